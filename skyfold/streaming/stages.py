"""Incremental stages on Structured Streaming.

Each stage reads its input layer as a file stream with its own checkpoint (so every
consumer gets each appended row exactly once across stops and restarts) and handles
micro-batches in ``foreachBatch``:

* the batch's work set is its new rows plus the rows parked by the previous failed
  batch of the stage;
* on success the output is committed to the stage's table; on failure the whole work
  set is committed as the retry queue instead. Either way the commit happens before
  the checkpoint advances, and a replayed micro-batch finds its commit and does nothing;
* failures do not stop the stream (a stopped stream would replay the failed batch alone
  instead of merging it with the next one); they are raised once the run has ended;
* a run with no new input still retries a non-empty queue.

Runs use ``availableNow``: they process everything pending, then stop, so a scheduler
can start them daily. No ``maxFilesPerTrigger`` is set, so a commit of the input layer
(for example one day of FLAT rows) is never split between micro-batches.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions.joins import materialize
from skyfold.operators import conform, nested, scd2
from skyfold.session import small_batches
from skyfold.sources import landing
from skyfold.sources.store import AppendTable, HistoryTable
from skyfold.sources.tables import empty_table

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Spark's file streams pass over files much older than the newest one seen, by a week unless
# told otherwise. Late files must load too, so the limit lies beyond any delay.
MAX_FILE_AGE = "36500d"

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """One or more batches of a run failed; their input waits in the retry queue."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything pending on ``stream`` through ``handler`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def change_stream(spark: SparkSession, source_path: str, schema, sink: str, checkpoint: str) -> None:
    """Copy the rows appended to a Parquet layer since this consumer's last run into ``sink``.

    The sink is a Parquet folder written by Spark's file sink, whose log makes each
    micro-batch visible exactly once; rows carry ``action = 'INSERT'``.
    """
    stream = spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(schema).parquet(source_path).withColumn("action", F.lit("INSERT"))
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_files_stream(
    spark: SparkSession,
    landing_root: str,
    raw: AppendTable,
    rejected: AppendTable,
    checkpoint: str,
    clock: Callable[[], dt.datetime] = _now,
) -> None:
    """Load files as they land, each path once, into RAW; rejected files go to a side table.

    ``created_ts`` is the clock read when the micro-batch starts, shared by all its rows.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .load(landing_root)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        source = f"s{batch_id}"
        if source in raw.log.done_sources():
            return
        ts = clock()
        files = _relative(batch, landing_root)
        decoded = files.where(~landing.is_temporary(F.col("path"))).select(
            landing.relative_name(F.col("path")).alias("filename"),
            "path",
            landing.documents.decode(F.col("content"), landing.is_gzip(F.col("path"))).alias("_d"),
        )
        with small_batches(batch.sparkSession):
            decoded = materialize(decoded)
        rows = scd2.enforce_raw_constraints(landing.documents_of(decoded, F.lit(ts)))
        rejected.append(landing.rejected_files(decoded), source=source)
        raw.append(rows, source=source)

    run_available(stream, handle, checkpoint)


def _relative(batch: DataFrame, root: str) -> DataFrame:
    prefix = landing._path_part(root) + "/"
    local = F.regexp_replace(F.col("path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    rel = F.when(local.startswith(prefix), F.substring(local, len(prefix) + 1, 1 << 30)).otherwise(local)
    return batch.select(F.concat(F.lit(landing.LANDING_PREFIX), rel).alias("path"), "content")


class RawToFlat:
    """RAW -> FLAT: flatten new RAW rows (plus parked ones) and append them to FLAT.

    Documents that HISTORY will have no row of are listed in ``lost``, if given.
    """

    def __init__(self, spark: SparkSession, raw: AppendTable, flat: AppendTable, checkpoint: str,
                 clock: Callable[[], dt.datetime | Column] = _now, lost: AppendTable | None = None):
        self.lost = lost
        self.spark, self.raw, self.flat, self.checkpoint, self.clock = spark, raw, flat, checkpoint, clock
        self.errors: list[str] = []
        self.batches = 0

    def transform(self, work: DataFrame, ts: dt.datetime | Column) -> DataFrame:
        return nested.flatten_forecast(work, F.lit(ts).cast("timestamp"))

    def _process(self, new_rows: DataFrame | None, source: str) -> None:
        if source in self.flat.log.done_sources():
            return
        queue = self.flat.queue(self.raw.schema)
        work = queue if new_rows is None else new_rows.select(*self.raw.schema.names).unionByName(queue)
        work = materialize(work)
        try:
            if self.lost is not None:
                self.lost.append(nested.lost_documents(work), source=source)
            self.flat.append(self.transform(work, self.clock()), source=source)
        except Exception as err:
            self.flat.park(work, self.raw.schema, source=source)
            self.errors.append(f"batch {source}: {type(err).__name__}: {err}")
            log.error("RAW -> FLAT batch %s failed and was parked for retry: %s", source, err)
        self.batches += 1

    def run(self) -> None:
        stream = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(self.raw.schema).parquet(self.raw.stream_path())
        run_available(stream, lambda df, i: self._process(df, f"s{i}"), self.checkpoint)
        if self.batches == 0 and self.flat.queue(self.raw.schema).limit(1).count():
            self._process(None, f"retry-{uuid.uuid4().hex[:8]}")
        if self.errors:
            raise StageFailed("; ".join(self.errors))


class FlatToHistory:
    """FLAT -> HISTORY: conform new FLAT rows (plus parked ones) and version them.

    ``batcher(new_rows, queue)`` tags the work set with batch order, date and clock; by
    default each UTC load date is a batch clocked at 09:20, with parked rows joining the
    first one. Failing batches are parked together with every later batch of the run.

    A micro-batch that holds several load dates (a catch-up run) is written in one pass, and each
    load date becomes a HISTORY commit of its own, in date order. A restart inside the micro-batch
    resumes at the first uncommitted date.

    With ``quarantine``, an uncastable value keeps only its own file out of HISTORY: the value is
    listed there, and the rest of the batch is loaded.
    """

    def __init__(self, spark: SparkSession, flat: AppendTable, history: HistoryTable, checkpoint: str,
                 batcher: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                 quarantine: AppendTable | None = None):
        self.quarantine = quarantine
        self.spark, self.flat, self.history, self.checkpoint = spark, flat, history, checkpoint
        self.batcher = batcher or (lambda new, queue: scd2.daily_batches(new, "09:20", queue=queue))
        self.errors: list[str] = []
        self.dropped = 0
        self.batches = 0

    def _process(self, new_rows: DataFrame, source: str) -> None:
        if source in self.history.log.done_sources():
            return
        new_rows = materialize(new_rows.select(*spec.FLAT_COLUMNS))
        work = self.batcher(new_rows, self.history.queue())
        self.batches += 1
        try:
            if self.quarantine is not None:
                bad = materialize(conform.uncastable_values(work))
                self.quarantine.append(bad, source=source)
                work = conform.without_bad_files(work, bad)
            result = self.history.apply(work, source=source)
        except Exception as err:
            self.history.park(work, source=source)
            self.errors.append(f"batch {source}: {type(err).__name__}: {err}")
            log.error("FLAT -> HISTORY batch %s failed and was parked for retry: %s", source, err)
            return
        if result is None:
            return
        self.dropped += result.dropped
        report = report_load(work, result)
        if report:
            self.errors.append(report)

    def run(self) -> None:
        stream = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(spec.FLAT_SCHEMA).parquet(self.flat.stream_path())
        run_available(stream, lambda df, i: self._process(df, f"s{i}"), self.checkpoint)
        if self.batches == 0 and self.history.queue().limit(1).count():
            self._process(empty_table(self.spark, spec.FLAT_SCHEMA), f"retry-{uuid.uuid4().hex[:8]}")
        if self.errors:
            raise StageFailed("; ".join(self.errors))


def report_load(work: DataFrame, result: scd2.LoadResult) -> str | None:
    """Log the rows each load date dropped, and the date that failed, which is also returned."""
    for batch in result.applied:
        if batch.dropped:
            log.warning("HISTORY load of %s: %d rows dropped for a missing required field", batch.day, batch.dropped)
    if result.failed_seq is None:
        return None
    message = _describe_failure(work, result.failed_seq)
    log.error("HISTORY load parked for retry: %s", message)
    return message


def _describe_failure(work: DataFrame, failed_seq) -> str:
    """Name a column, text and file of the first uncastable value of the failing batch."""
    batch = work.where(F.col(scd2.SEQ) == F.lit(failed_seq))
    bad = conform.uncastable_values(batch).limit(1).collect()
    day = batch.agg(F.min(scd2.DAY)).first()[0]
    if not bad:
        return f"batch of {day} failed"
    r = bad[0]
    return f"batch of {day}: column {r['column_name']} holds uncastable text {r['text']!r} in file {r['filename']}"
