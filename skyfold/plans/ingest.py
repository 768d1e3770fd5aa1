"""Jobs over the landing folder and the fetch records.

``landed_files`` records every write to the landing folder (path, size, modification
time, bytes); ``api_responses`` records every request made to the forecast service.
Jobs that store files or tables do so in a fresh folder under the session's checkpoint
folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions.joins import join_small, materialize
from skyfold.operators import scd2
from skyfold.plans.layers import DEFAULT_RUN_CLOCK
from skyfold.session import fresh_work_dir, small_batches
from skyfold.sources import fetch, landing
from skyfold.sources.files import list_files, move_files, write_files
from skyfold.sources.store import AppendTable
from skyfold.sources.tables import read_table

REJECTED_SCHEMA = spec.REJECTED_SCHEMA
RAW_ROWS_SCHEMA = spec.RAW_LOADED_SCHEMA


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.inventory_from_table(read_table(spark, data_dir, "landed_files"))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


# ---- landing folder -------------------------------------------------------------------------


def list_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.list_landing(_files(spark, data_dir))


def overwritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.overwritten_files(_files(spark, data_dir))


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the plain (non-``.gz``) files; a file that does not parse gives one NULL row."""
    return landing.scan_documents(landing.decoded_files(_files(spark, data_dir), decompress=False))


def scan_compressed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of plain and gzip files, read in one scan."""
    return landing.scan_documents(landing.decoded_files(_files(spark, data_dir), decompress=True))


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live file: whether it loads as a whole, and its document count."""
    return landing.file_verdicts(_files(spark, data_dir))


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live landed files that a load rejects as a whole, with the reason (the ingest's side output)."""
    return landing.rejected_files(landing.decoded_files(_files(spark, data_dir)))


class IngestRun:
    """A batch ingest of landed files into a RAW table, with the rejected files as a side table.

    Only files whose relative name is not in RAW yet are read, and none that an earlier run
    has judged, rejected and empty ones included, unless they were written again. So a second
    run over the same files adds nothing, and one after a stop neither loses nor doubles a file.
    Where loaded files are moved away (see :meth:`tidy`), ``by_name`` should be off: a file
    that lands under an old name is a new one there.
    """

    def __init__(self, spark: SparkSession, root: str, raw_seed: DataFrame | None = None, by_name: bool = True):
        self.spark, self.by_name = spark, by_name
        self.raw = AppendTable(spark, f"{root}/raw", RAW_ROWS_SCHEMA, seed=raw_seed)
        self.rejected = AppendTable(spark, f"{root}/rejected", REJECTED_SCHEMA)
        self._handled = AppendTable(spark, f"{root}/handled", spec.HANDLED_SCHEMA)

    def handled(self) -> DataFrame:
        """The files judged so far. A run counts once its RAW rows are committed, which comes last."""
        return self._handled.read(self.raw.log.done_sources())

    def run(self, files: DataFrame, clock: dt.datetime | Column) -> bool:
        """Load pending files, stamped with ``clock`` (which may use ``modified_ts``); returns False when nothing was pending (the run is skipped)."""
        pending = join_small(files, self.handled(), ["path", "modified_ts"], "left_anti")
        if self.by_name:
            pending = landing.pending_files(pending, self.raw.read())
        with small_batches(self.spark):
            decoded = materialize(landing.decoded_files(pending))
        if decoded.limit(1).count() == 0:
            return False
        rows = scd2.enforce_raw_constraints(landing.documents_of(decoded, F.lit(clock)))
        source = uuid.uuid4().hex[:12]
        self._handled.append(decoded.select("path", "modified_ts", F.col("_d.accepted").alias("accepted")), source)
        self.rejected.append(landing.rejected_files(decoded), source)
        self.raw.append(rows, source)
        return True

    def tidy(self, landing_root: str, root: str) -> int:
        """Move judged files out of the landing folder: loaded ones to ``root/archive``, rejected ones to ``root/rejected``.

        Returns how many were moved. A run that stopped midway is finished by the next.
        """
        present = landing.inventory_from_folder(self.spark, landing_root).select("path", "modified_ts")
        judged = present.join(self.handled(), ["path", "modified_ts"]).select(
            landing.relative_name(F.col("path")).alias("relpath"),
            F.unix_millis("modified_ts").alias("modified"),
            F.concat_ws("/", F.when(F.col("accepted"), "archive").otherwise("rejected"), landing.relative_name(F.col("path"))).alias("target"),
        )
        return move_files(judged.distinct(), landing_root, root)


def ingest_landed_files(spark: SparkSession, data_dir: str, clock: dt.datetime = DEFAULT_RUN_CLOCK) -> DataFrame:
    """RAW rows of every accepted landed file, loaded into a fresh RAW table."""
    job = IngestRun(spark, fresh_work_dir(spark, "ingest"))
    job.run(_files(spark, data_dir), clock)
    return job.raw.read()


def refresh_ingest(spark: SparkSession, data_dir: str, clock: dt.datetime = DEFAULT_RUN_CLOCK) -> DataFrame:
    """Rows loaded for landed files whose name does not occur in the existing RAW table."""
    raw = read_table(spark, data_dir, "raw_forecasts")
    job = IngestRun(spark, fresh_work_dir(spark, "refresh"), raw_seed=raw.select("filename", "src_json", "created_ts"))
    job.run(_files(spark, data_dir), clock)
    return job.raw.read().where(F.col("doc_index").isNotNull())


def archive_landing(spark: SparkSession, data_dir: str, clock: dt.datetime = DEFAULT_RUN_CLOCK) -> DataFrame:
    """The landing, archive and rejected folders after a load at ``clock`` and the later arrivals.

    The recorded writes are replayed into a real folder: those before the clock, then, once the
    load has moved its files away, the others.
    """
    root = fresh_work_dir(spark, "archive")
    late = F.col("modified_ts") >= F.lit(clock)
    job = IngestRun(spark, root, by_name=False)

    def land(writes: DataFrame) -> None:
        rows = landing.latest_writes(writes).select(landing.relative_name(F.col("path")).alias("relpath"), "content")
        write_files(rows, f"{root}/files/landing").count()

    files = _files(spark, data_dir)
    land(files.where(~late))
    job.run(landing.inventory_from_folder(spark, f"{root}/files/landing"), clock)
    job.tidy(f"{root}/files/landing", f"{root}/files")
    land(files.where(late))
    return list_files(spark, f"{root}/files")


# ---- fetching -------------------------------------------------------------------------------


def plan_requests(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_CLOCK) -> DataFrame:
    return fetch.plan_requests(read_table(spark, data_dir, "places"), run_ts)


def fetch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.outcomes(_responses(spark, data_dir))


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key of the real place behind each registration."""
    return fetch.resolve_places(read_table(spark, data_dir, "places"))


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and forecast date: attempts, successes, and places never fetched."""
    return fetch.coverage(read_table(spark, data_dir, "places"), _responses(spark, data_dir))


def json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.json_normalize(_responses(spark, data_dir))


def land_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every successful body in a fresh landing folder; return the files as stored."""
    root = fresh_work_dir(spark, "landing")
    fetch.land(_responses(spark, data_dir), root)
    stored = landing.inventory_from_folder(spark, root)
    name = landing.base_name(F.col("path"))
    return stored.select(
        F.regexp_extract(name, r"_(\d+)\.json$", 1).cast("long").alias("response_id"),
        name.alias("name"),
        F.col("content").cast("string").alias("content"),
    )


def fetch_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every recorded fetch; successful bodies are landed as files."""
    responses = _responses(spark, data_dir)
    root = fresh_work_dir(spark, "landing")
    fetch.land(responses, root)
    return fetch.outcomes(responses, with_names=True)



# ---- SQL statements of the same results ------------------------------------------------------
# Each states what a job above returns, as SQL over the tables registered as views under
# their names; the tests run them in DuckDB and compare.

LIST_LANDING_SQL = """
SELECT path, arg_max(size_bytes, (modified_ts, file_id)) AS length, max(modified_ts) AS modified
FROM landed_files GROUP BY path
"""

OVERWRITTEN_FILES_SQL = """
SELECT path, count(*) AS writes, count(DISTINCT content) AS distinct_contents,
  min(modified_ts) AS first_modified, max(modified_ts) AS last_modified,
  sum(size_bytes) - arg_max(size_bytes, (modified_ts, file_id)) AS lost_bytes
FROM landed_files GROUP BY path HAVING count(*) > 1
"""

PLAN_REQUESTS_SQL = """
SELECT place_id, q, '1' AS days, '2026-03-02' AS dt FROM places WHERE active
"""

FETCH_COVERAGE_SQL = """
WITH per_day AS (
  SELECT place_id, dt, count(*) AS attempts,
    count(*) FILTER (WHERE status_code BETWEEN 200 AND 299 AND json_valid(body)) AS successes
  FROM api_responses GROUP BY place_id, dt
)
SELECT d.place_id, d.dt, d.attempts, d.successes, p.active, d.successes > 0 AS covered
FROM per_day d LEFT JOIN places p USING (place_id)
UNION ALL
SELECT place_id, NULL, 0, 0, active, false FROM places WHERE place_id NOT IN (SELECT place_id FROM per_day)
"""

RESOLVE_PLACES_SQL = """
SELECT place_id,
    first_value(place_id) OVER (PARTITION BY lat, lon, lower(trim(q)) ORDER BY added_ts, place_id) AS real_place_id,
    count(*) OVER (PARTITION BY lat, lon, lower(trim(q))) AS registrations
FROM places
"""
