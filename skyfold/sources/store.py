"""Layer tables with atomic, idempotent batch commits on plain Parquet.

Parquet folders cannot be updated in place, so each batch is written into a hidden
staging folder and then renamed into place as ``b=<seq>.<flags>.<attempt>.<source>``.
The rename is the commit: readers (batch reads and Spark's streaming file source alike)
only ever see whole batches, an interrupted write stays invisible, and the ``source``
part records which input (for example a stream's micro-batch id) produced the batch, so
replaying that input is a no-op. Nothing is ever deleted: a failed attempt leaves an
orphan staging folder that no reader looks at.

Folder layout (names starting with ``_`` are hidden from Parquet readers)::

    root/b=<seq>.<flags>.<attempt>.<source>/          data of a committed batch
    root/b=<seq>.<flags>.<attempt>.<source>/_queue/   rows it parked (retry queue)
    root/_staging/<attempt>/                          a batch being written
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyfold import spec
from skyfold.operators import conform, scd2
from skyfold.sources import fs
from skyfold.sources.tables import as_flat, as_history, conform_to, empty_table

PREFIX = "b="


@dataclass(frozen=True)
class Commit:
    seq: int
    flags: str
    attempt: str
    source: str

    @property
    def folder(self) -> str:
        return f"{PREFIX}{self.seq:08d}.{self.flags}.{self.attempt}.{self.source}"

    @property
    def has_data(self) -> bool:
        return "a" in self.flags

    @property
    def parked(self) -> bool:
        return "p" in self.flags

    @property
    def is_whole(self) -> bool:
        """The commit holds the whole table and replaces all earlier ones."""
        return "w" in self.flags

    @staticmethod
    def parse(name: str) -> Commit | None:
        if not name.startswith(PREFIX):
            return None
        parts = name[len(PREFIX):].split(".", 3)
        if len(parts) != 4 or not parts[0].isdigit():
            return None
        return Commit(int(parts[0]), parts[1], parts[2], parts[3])


class CommitLog:
    """Ordered batch commits of one table: its ``b=`` folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> list[Commit]:
        found = [Commit.parse(n) for n in fs.list_names(self.spark, self.root)]
        return sorted((c for c in found if c), key=lambda c: c.seq)

    def done_sources(self) -> set[str]:
        return {c.source for c in self.commits()}

    def begin(self, source: str | None) -> tuple[Commit, str]:
        """A new batch and the staging folder to write it into."""
        commits = self.commits()
        seq = commits[-1].seq + 1 if commits else 1
        pending = Commit(seq, "", uuid.uuid4().hex[:12], source or uuid.uuid4().hex[:8])
        return pending, f"{self.root}/_staging/{pending.attempt}"

    def commit(self, pending: Commit, staging: str, flags: str) -> Commit:
        done = Commit(pending.seq, flags or "n", pending.attempt, pending.source)
        if not fs.exists(self.spark, staging):
            self.spark.range(0).write.parquet(f"{staging}/_empty")
        fs.rename(self.spark, staging, f"{self.root}/{done.folder}")
        return done


class AppendTable:
    """An append-only layer (RAW, FLAT, a rejected-file list): one folder per committed batch.

    ``seed`` is an existing table the layer starts from; it is read, never copied.
    """

    def __init__(self, spark: SparkSession, root: str, schema, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed = seed
        self.log = CommitLog(spark, self.root)

    def read(self, sources: set[str] | None = None) -> DataFrame:
        """All rows, or those that the given sources have committed."""
        wanted = [c for c in self.log.commits() if c.has_data and (sources is None or c.source in sources)]
        paths = [f"{self.root}/{c.folder}" for c in wanted]
        parts = []
        if self.seed is not None:
            parts.append(conform_to(self.seed, self.schema))
        if paths:
            parts.append(self.spark.read.schema(self.schema).parquet(*paths))
        if not parts:
            return empty_table(self.spark, self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, df: DataFrame, source: str | None = None) -> Commit | None:
        """Write ``df`` as one batch; skipped when ``source`` was already committed."""
        if source is not None and source in self.log.done_sources():
            return None
        pending, staging = self.log.begin(source)
        conform_to(df, self.schema).write.mode("errorifexists").parquet(staging)
        return self.log.commit(pending, staging, "a")

    def park(self, df: DataFrame, schema, source: str | None = None) -> Commit | None:
        """Store a failed batch's whole input as the retry queue (no data rows are added)."""
        if source is not None and source in self.log.done_sources():
            return None
        pending, staging = self.log.begin(source)
        conform_to(df, schema).write.mode("errorifexists").parquet(f"{staging}/_queue")
        return self.log.commit(pending, staging, "p")

    def queue(self, schema) -> DataFrame:
        """Input parked by the latest batch if it failed; empty after a success."""
        commits = self.log.commits()
        if commits and commits[-1].parked:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{commits[-1].folder}/_queue")
        return empty_table(self.spark, schema)

    def stream_path(self) -> str:
        """Glob of committed batch folders, for a streaming file source over this table."""
        return f"{self.root}/{PREFIX}*"


class HistoryTable:
    """HISTORY as type-2 versions, stored so that a load never rewrites older rows.

    A load stores only the rows it adds. It expires the current rows of its locations in
    earlier commits; reading works that out from the locations of each commit. Only an
    existing HISTORY taken in as ``seed`` and a rollback store the whole table. A batch that fails is
    parked with every later one of its run in the retry queue, which the next run takes in.
    """

    #: The commit a stored row belongs to: Spark reads it from the folder's name.
    COMMIT = PREFIX.rstrip("=")

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None, zone: str = "UTC"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.zone = zone
        self.log = CommitLog(spark, self.root)
        if seed is not None and not self.log.commits():
            self._replace(seed, "seed")

    def _replace(self, rows: DataFrame, source: str | None) -> None:
        """Commit ``rows`` as the whole of HISTORY; earlier commits are no longer read."""
        pending, staging = self.log.begin(source)
        as_history(rows).write.mode("errorifexists").parquet(staging)
        self.log.commit(pending, staging, "aw")

    def read(self) -> DataFrame:
        applied = [c for c in self.log.commits() if c.has_data]
        applied = applied[max((i for i, c in enumerate(applied) if c.is_whole), default=0):]
        if not applied:
            return empty_table(self.spark, spec.HISTORY_SCHEMA)
        schema = StructType(spec.HISTORY_SCHEMA.fields + [StructField(self.COMMIT, StringType())])
        files = self.spark.read.schema(schema).option("basePath", self.root)
        return scd2.expire_by_later_loads(files.parquet(*[f"{self.root}/{c.folder}" for c in applied]), self.COMMIT)

    def queue(self) -> DataFrame:
        """Rows parked by the latest run if it failed; empty after a success."""
        runs = [c for c in self.log.commits() if not c.is_whole]
        if runs and runs[-1].parked:
            return self.spark.read.schema(spec.FLAT_SCHEMA).parquet(f"{self.root}/{runs[-1].folder}/_queue")
        return empty_table(self.spark, spec.FLAT_SCHEMA)

    def park(self, work: DataFrame, source: str | None = None) -> None:
        """Commit a failed run's whole work set as the retry queue; HISTORY is unchanged."""
        if source is not None and source in self.log.done_sources():
            return
        pending, staging = self.log.begin(source)
        work = self._uncommitted(work, source)
        conform_to(work, spec.FLAT_SCHEMA).write.mode("errorifexists").parquet(f"{staging}/_queue")
        self.log.commit(pending, staging, "p")

    def _uncommitted(self, work: DataFrame, source: str | None) -> DataFrame:
        """``work`` without the batches that an interrupted run of ``source`` has committed already."""
        done = [int(s.rpartition("@")[2]) for s in self.log.done_sources() if s.startswith(f"{source}@")]
        return work.where(F.col(scd2.SEQ) > max(done)) if done else work

    def correct_queue(self, corrections: DataFrame | None = None) -> DataFrame:
        """Replace values in the retry queue, so that the next run can load it.

        ``corrections`` has the columns of :func:`skyfold.operators.conform.uncastable_values` and
        ``value``, the text to put in place. Without it every uncastable value becomes NULL.
        The corrected queue is stored with the list of corrections, which is returned.
        """
        parked = self.queue()
        if corrections is None:
            corrections = conform.uncastable_values(parked).withColumn("value", F.lit(None).cast("string"))
        if corrections.isEmpty():
            return corrections
        pending, staging = self.log.begin(None)
        corrections.write.mode("errorifexists").parquet(f"{staging}/_corrections")
        corrections = self.spark.read.parquet(f"{staging}/_corrections")
        conform.correct(parked, corrections).write.mode("errorifexists").parquet(f"{staging}/_queue")
        done = self.log.commit(pending, staging, "p")
        return self.spark.read.parquet(f"{self.root}/{done.folder}/_corrections")

    def rollback(self, before) -> None:
        """Undo every load made at or after the instant ``before``, in one commit. The retry queue stays."""
        self._replace(scd2.undo_loads(self.read(), before), None)

    def apply(self, work: DataFrame, source: str | None = None) -> scd2.LoadResult | None:
        """Apply tagged FLAT batches (see :func:`skyfold.operators.scd2.replay`), each as a commit of its own.

        All batches are written in one pass and then committed in order. A run that stopped
        in between goes on after its last commit when it is given the same ``source`` again.
        Returns None when all of ``source`` was committed before. An empty work set commits
        nothing, so a waiting queue isn't marked as taken in.
        """
        if source is not None and source in self.log.done_sources():
            return None
        source = source or uuid.uuid4().hex[:8]
        work = self._uncommitted(work, source)
        result = scd2.judge_batches(work)
        if not result.batches:
            return result
        pending, staging = self.log.begin(source)
        good = result.applied
        if any(b.kept for b in good):
            rows = scd2.new_versions(scd2.applied_rows(work, result.failed_seq), self.zone)
            # NOT NULL rules are enforced inside the write; rows of a batch go to few files.
            rows = scd2.enforce_history_constraints(rows).hint("rebalance", F.col(scd2.SEQ))
            rows.write.mode("errorifexists").partitionBy(scd2.SEQ).parquet(f"{staging}/rows")
        commits = [(f"{source}@{b.seq}", f"{staging}/rows/{scd2.SEQ}={b.seq}", "a" if b.kept else "n") for b in good]
        if result.failed_seq is not None:
            parked = as_flat(scd2.parked_rows(work, result.failed_seq))
            parked.write.mode("errorifexists").parquet(f"{staging}/parked/_queue")
            commits.append((source, f"{staging}/parked", "p"))
        commits[-1] = (source, *commits[-1][1:])
        for i, (name, folder, flags) in enumerate(commits):
            self.log.commit(replace(pending, seq=pending.seq + i, source=name), folder, flags)
        return result
