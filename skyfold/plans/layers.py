"""Batch jobs over the feed's RAW, FLAT and HISTORY tables.

Every job takes the session and the folder that holds the tables, reads only what it
needs and returns a DataFrame; nothing is collected except tiny per-batch aggregates.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions import casts
from skyfold.operators import conform, nearest, nested, scd2, weather
from skyfold.session import fresh_work_dir
from skyfold.sources import catalog
from skyfold.sources.store import HistoryTable
from skyfold.sources.tables import as_flat, read_table
from skyfold.streaming.stages import report_load

log = logging.getLogger(__name__)

# Run clock used when a job is not given one: a morning load in the feed's span.
DEFAULT_RUN_CLOCK = dt.datetime(2026, 3, 1, 9, 20, tzinfo=dt.timezone.utc)

# Clock time (UTC) of each daily FLAT -> HISTORY batch.
DAILY_BATCH_TIME = "09:20"


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_forecasts")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_history")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_forecasts")


def first_load_date(flat: DataFrame):
    """The earliest UTC load date of FLAT (one scalar)."""
    return flat.agg(F.min(casts.utc_date(F.col("dw_createts"))).alias("d")).collect()[0]["d"]


# ---- RAW -> FLAT --------------------------------------------------------------------------


def flatten_forecast(spark: SparkSession, data_dir: str, clock=DEFAULT_RUN_CLOCK) -> DataFrame:
    """FLAT rows of every RAW document, stamped with the run clock."""
    return nested.flatten_forecast(_raw(spark, data_dir), F.lit(clock).cast("timestamp"))


def document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RAW row with its own document id."""
    return nested.with_document_id(_raw(spark, data_dir)).select("filename", "created_ts", "src_json", "doc_id")


def flatten_object(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.flatten_object(_raw(spark, data_dir))


def flatten_array(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.flatten_array(_raw(spark, data_dir))


def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.extract_location(_raw(spark, data_dir))


def extract_astro(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.extract_astro(_raw(spark, data_dir))


def extract_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.extract_hourly(_raw(spark, data_dir))


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.union_tagged(_raw(spark, data_dir))


def join_location_astro(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.location_astro_rows(_raw(spark, data_dir))


def join_location_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.flatten_by_joins(_raw(spark, data_dir))


def document_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.document_profile(_raw(spark, data_dir))


# ---- FLAT checks and typing -----------------------------------------------------------------


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.require_not_null(_flat(spark, data_dir))


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.dropped_rows_report(_flat(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.distinct_locations(_flat(spark, data_dir))


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.cast_decimal_report(_flat(spark, data_dir))


def uncastable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.uncastable_values(_flat(spark, data_dir))


def cast_forecast_time(spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    return conform.time_casts(_flat(spark, data_dir), zone)


def sort_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.sort_forecasts(_flat(spark, data_dir))


def conform_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily FLAT batch cast and stamped into HISTORY rows; failing batches give none.

    Failing batches and dropped rows are logged.
    """
    flat = _flat(spark, data_dir)
    verdicts = conform.judge_days(flat)
    for v in verdicts:
        if v.dropped:
            log.warning("FLAT batch of %s: %d rows dropped for a missing required field", v.day, v.dropped)
        if v.fails:
            log.error("FLAT batch of %s fails: column %s holds uncastable text %r in file %s", v.day, v.column_name, v.text, v.filename)
    return conform.conform_daily(flat, verdicts, DAILY_BATCH_TIME)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each daily FLAT batch: sizes, drops, locations and whether it would fail."""
    return conform.load_summary(_flat(spark, data_dir))


def late_arrival_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.late_arrivals(_flat(spark, data_dir))


def union_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first day's new FLAT rows stacked with the rows parked by an earlier failed run."""
    flat = _flat(spark, data_dir)
    first = first_load_date(flat)
    new = flat.where(casts.utc_date(F.col("dw_createts")) == F.lit(first))
    return as_flat(new).unionByName(as_flat(read_table(spark, data_dir, "flat_rerun")))


# ---- HISTORY --------------------------------------------------------------------------------


def current_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.current_versions(_history(spark, data_dir))


def match_incoming_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = conform.distinct_locations(_flat(spark, data_dir))
    return scd2.match_keys(_history(spark, data_dir), keys)


def scd2_expire(spark: SparkSession, data_dir: str, clock=DEFAULT_RUN_CLOCK) -> DataFrame:
    """HISTORY after expiring the current rows of every location in FLAT, taken as one batch."""
    keys = conform.distinct_locations(_flat(spark, data_dir))
    ts = F.lit(clock).cast("timestamp")
    return scd2.expire(_history(spark, data_dir), keys, ts, casts.utc_date(ts))


def _one_day(spark: SparkSession, data_dir: str, load_date):
    flat = _flat(spark, data_dir)
    day = load_date or first_load_date(flat)
    batch = flat.where(casts.utc_date(F.col("dw_createts")) == F.lit(day).cast("date"))
    return scd2.daily_batches(batch, DAILY_BATCH_TIME)


def scd2_insert(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """HISTORY plus one day's conformed FLAT batch as current versions (no expiry)."""
    history = _history(spark, data_dir)
    work = _one_day(spark, data_dir, load_date)
    if scd2.first_failing_batch(work) is not None:
        return history
    rows = conform.require_not_null(work).select(
        *conform.typed_columns(), *conform.stamp_columns(F.col(scd2.CLOCK), F.col(scd2.DAY))
    )
    return history.select(*spec.HISTORY_COLUMNS).unionByName(rows)


def scd2_apply(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """The stored HISTORY after one day's FLAT batch, in one commit: its locations expire and its rows are added.

    A failing batch is parked and changes nothing.
    """
    table = HistoryTable(spark, f"{fresh_work_dir(spark, 'apply')}/history", seed=_history(spark, data_dir))
    work = _one_day(spark, data_dir, load_date)
    report_load(work, table.apply(work, source="batch"))
    return table.read()


def replayed_history(spark: SparkSession, data_dir: str, seed: DataFrame | None = None) -> HistoryTable:
    """A stored HISTORY after every daily FLAT batch, each a commit of its own, on top of ``seed``.

    The first failing batch and all later ones wait in its retry queue; what failed is logged.
    """
    table = HistoryTable(spark, f"{fresh_work_dir(spark, 'history')}/history", seed=seed)
    table.park(read_table(spark, data_dir, "flat_rerun"), source="earlier-run")
    work = scd2.daily_batches(_flat(spark, data_dir), DAILY_BATCH_TIME, queue=table.queue())
    report_load(work, table.apply(work, source="replay"))
    return table


def flat_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """HISTORY after loading every daily FLAT batch in date order (failing ones parked)."""
    return replayed_history(spark, data_dir, _history(spark, data_dir)).read()


def repair_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """HISTORY after uncastable values in the retry queue became NULL and the queue was loaded.

    The queue runs as one batch on the day after the last FLAT load.
    """
    table = replayed_history(spark, data_dir, _history(spark, data_dir))
    table.correct_queue()
    last = _flat(spark, data_dir).agg(F.max(casts.utc_date(F.col("dw_createts")))).first()[0]
    if last is not None:
        day = last + dt.timedelta(days=1)
        clock = dt.datetime.combine(day, dt.time.fromisoformat(DAILY_BATCH_TIME), dt.timezone.utc)
        table.apply(scd2.single_batch(table.queue(), clock, day), source="repair")
    return table.read()


def rollback_history(
    spark: SparkSession, data_dir: str, before=dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """HISTORY as it was before the loads made at or after ``before``."""
    table = HistoryTable(spark, f"{fresh_work_dir(spark, 'rollback')}/history", seed=_history(spark, data_dir))
    table.rollback(before)
    return table.read()


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's weather by day, from the newest forecast of every hour."""
    return weather.daily_weather(flat_to_history(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken spells of forecast rain, by location."""
    return weather.rain_spells(flat_to_history(spark, data_dir))


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """FLAT files whose metric and imperial values contradict each other."""
    return weather.unit_mismatches(_flat(spark, data_dir))


def nearest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current forecast nearest to every place, fetched for it or not."""
    return nearest.nearest_forecast(read_table(spark, data_dir, "places"), _history(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far temperature forecasts were off, by the hours they looked ahead."""
    return weather.forecast_accuracy(_raw(spark, data_dir))


def correct_temperatures(
    spark: SparkSession, data_dir: str, since=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Temperature forecasts issued from ``since`` on, corrected by how earlier ones erred.

    What was learned is stored as a table of one row, which ``weather.corrected_temperature`` applies.
    """
    pairs = weather.forecast_pairs(_raw(spark, data_dir))
    path = fresh_work_dir(spark, "temperature-correction")
    weather.learn_correction(pairs.where(F.col("at") < since.timestamp())).write.parquet(path)
    log.info("the learned correction is in %s", path)
    instant = lambda c: F.timestamp_micros((F.col(c) * 1_000_000).cast("long"))
    return pairs.where(F.col("issued") >= since.timestamp()).select(
        "country", "region", instant("issued").alias("issued_ts"), instant("start").alias("hour_ts"),
        instant("at").alias("observed_ts"), F.col("forecast").alias("forecast_c"), F.col("observed").alias("observed_c"),
        weather.corrected_temperature(spark.read.parquet(path).first()).alias("corrected_c"),
    )


def document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path and JSON type in the RAW documents, and whether FLAT uses it."""
    return nested.document_schema(_raw(spark, data_dir))


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored retry queue after replaying every daily batch."""
    return replayed_history(spark, data_dir).queue()


def queue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What waits in the retry queue after the daily replay, per load date, and what blocks it."""
    return conform.queue_report(retry_queue(spark, data_dir))


def history_as_of(spark: SparkSession, data_dir: str, day=dt.date(2025, 12, 20)) -> DataFrame:
    return scd2.as_of(_history(spark, data_dir), day)


def version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.version_timeline(_history(spark, data_dir))


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and load that replaced a version: hours compared, changed, added, removed."""
    return scd2.version_changes(_history(spark, data_dir))


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.integrity_violations(_history(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.key_violations(_history(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.constraint_counts(_history(spark, data_dir), _raw(spark, data_dir))


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the catalog tables raw, flat, history and flat_queue, once they are declared and filled."""
    tables = catalog.LayerCatalog(spark, fresh_work_dir(spark, "catalog"))
    queue = read_table(spark, data_dir, "flat_rerun")
    catalog.publish(tables, _raw(spark, data_dir), _flat(spark, data_dir), _history(spark, data_dir), queue)
    return reduce(DataFrame.unionByName, map(tables.describe, ("raw", "flat", "history", "flat_queue")))


# ---- SQL statements of the same results ------------------------------------------------------
# Each states what a job above returns, as SQL over the feed's tables registered as views
# under their names; the tests run them in DuckDB and compare. The column lists come from
# the spec.

_KEPT = " AND ".join(f"{c} IS NOT NULL" for c in spec.REQUIRED_COLUMNS)
_UTC_DAY = "CAST(dw_createts AT TIME ZONE 'UTC' AS DATE)"
_TIME_OK = (
    "(regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{1,2}:\\d{2}')"
    " AND try_cast(substr(time, 1, 10) AS DATE) IS NOT NULL"
    " AND CAST(split_part(substr(time, 12), ':', 1) AS INT) <= 23"
    " AND CAST(split_part(substr(time, 12), ':', 2) AS INT) <= 59)"
)
_TIME_UTC = (
    "make_timestamptz(CAST(substr(time, 1, 4) AS INT), CAST(substr(time, 6, 2) AS INT), "
    "CAST(substr(time, 9, 2) AS INT), CAST(split_part(substr(time, 12), ':', 1) AS INT), "
    "CAST(split_part(substr(time, 12), ':', 2) AS INT), 0, 'UTC')"
)
_ANY_BAD = " OR ".join(
    [f"({c} IS NOT NULL AND try_cast({c} AS DECIMAL(12,2)) IS NULL)" for c in spec.NUMERIC_COLUMNS]
    + [f"NOT coalesce({_TIME_OK}, false)"]
)
_TYPED = ",\n  ".join(
    ["country", "region", f"CAST(substr(time, 1, 10) AS DATE) AS forecast_date", f"{_TIME_UTC} AS time"]
    + [f"try_cast({c} AS DECIMAL(12,2)) AS {c}" if c in spec.NUMERIC_COLUMNS else c for c in spec.HISTORY_ATTRIBUTES]
)

CURRENT_FORECAST_SQL = """
SELECT * FROM forecast_history
WHERE dw_last_effective_dt = DATE '9999-12-31' AND coalesce(dw_current_version_ind, false)
"""

REQUIRE_NOT_NULL_SQL = f"SELECT * FROM flat_forecasts WHERE {_KEPT}"

DISTINCT_KEYS_SQL = f"SELECT DISTINCT country, region FROM flat_forecasts WHERE {_KEPT}"

DROPPED_ROWS_REPORT_SQL = f"""
SELECT {_UTC_DAY} AS load_date, filename, count(*) AS dropped,
  count(*) FILTER (WHERE country IS NULL) AS missing_country,
  count(*) FILTER (WHERE region IS NULL) AS missing_region,
  count(*) FILTER (WHERE local_time IS NULL) AS missing_local_time,
  count(*) FILTER (WHERE time IS NULL) AS missing_time
FROM flat_forecasts WHERE NOT ({_KEPT})
GROUP BY ALL
"""

KEY_VIOLATIONS_SQL = """
SELECT country, region, forecast_date, dw_first_effective_dt, dw_last_effective_dt, count(*) AS n
FROM forecast_history GROUP BY ALL HAVING count(*) > 1
"""

VERSION_TIMELINE_SQL = """
SELECT country, region, dw_create_ts, dw_source_create_nm, dw_first_effective_dt, dw_last_effective_dt,
  count(*) AS hours, min(time) AS first_hour, max(time) AS last_hour,
  coalesce(bool_or(coalesce(dw_current_version_ind, false)), false) AS current
FROM forecast_history GROUP BY ALL
"""

HISTORY_AS_OF_SQL = """
SELECT * FROM forecast_history
WHERE dw_first_effective_dt <= DATE '2025-12-20' AND DATE '2025-12-20' < dw_last_effective_dt
"""

CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'forecast_history' AS table_name, 'not_null:{c}' AS rule, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM forecast_history"
        for c in spec.HISTORY_NOT_NULL
    ]
    + [
        "SELECT 'raw_forecasts', 'max_length:filename', count(*) FILTER (WHERE length(filename) > 2000) FROM raw_forecasts"
    ]
)

CAST_DECIMAL_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT {", ".join(spec.NUMERIC_COLUMNS)} FROM flat_forecasts)
  ON {", ".join(spec.NUMERIC_COLUMNS)} INTO NAME column_name VALUE text
)
SELECT column_name, text, try_cast(text AS DECIMAL(12,2)) AS value,
  try_cast(text AS DECIMAL(12,2)) IS NOT NULL AS castable, count(*) AS n
FROM long GROUP BY column_name, text
"""

UNCASTABLE_VALUES_SQL = f"""
WITH kept AS (SELECT *, {_UTC_DAY} AS load_date FROM flat_forecasts WHERE {_KEPT}),
long AS (
  UNPIVOT (SELECT load_date, filename, {", ".join(spec.NUMERIC_COLUMNS)}, time FROM kept)
  ON {", ".join(spec.NUMERIC_COLUMNS)}, time INTO NAME column_name VALUE text
)
SELECT load_date, filename, column_name, text, count(*) AS n FROM long
WHERE CASE WHEN column_name = 'time'
  THEN NOT coalesce((regexp_full_match(text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{1,2}}:\\d{{2}}')
    AND try_cast(substr(text, 1, 10) AS DATE) IS NOT NULL
    AND CAST(split_part(substr(text, 12), ':', 1) AS INT) <= 23
    AND CAST(split_part(substr(text, 12), ':', 2) AS INT) <= 59), false)
  ELSE try_cast(text AS DECIMAL(12,2)) IS NULL END
GROUP BY ALL
"""

CONFORM_FORECAST_SQL = f"""
WITH kept AS (SELECT *, {_UTC_DAY} AS load_date FROM flat_forecasts WHERE {_KEPT}),
bad AS (SELECT DISTINCT load_date FROM kept WHERE {_ANY_BAD})
SELECT
  {_TYPED},
  make_timestamptz(year(load_date), month(load_date), day(load_date), 9, 20, 0, 'UTC') AS dw_create_ts,
  CAST(NULL AS TIMESTAMPTZ) AS dw_last_update_ts,
  load_date AS dw_first_effective_dt,
  DATE '9999-12-31' AS dw_last_effective_dt,
  filename AS dw_source_create_nm,
  false AS dw_logical_delete_ind,
  true AS dw_current_version_ind
FROM kept WHERE load_date NOT IN (SELECT load_date FROM bad)
"""

SORT_FORECASTS_SQL = f"""
WITH rows AS (
  SELECT country, region, CAST(substr(time, 1, 10) AS DATE) AS forecast_date, {_TIME_UTC} AS time, filename
  FROM flat_forecasts WHERE {_KEPT} AND coalesce({_TIME_OK}, false)
)
SELECT *, rank() OVER (ORDER BY country COLLATE "binary", region COLLATE "binary", forecast_date, time DESC) AS pos
FROM rows
"""

LATE_ARRIVAL_REGRESSIONS_SQL = f"""
WITH loads AS (
  SELECT country, region, {_UTC_DAY} AS load_date, max(CAST(substr(time, 1, 10) AS DATE)) AS latest_forecast_date
  FROM flat_forecasts WHERE {_KEPT} AND coalesce({_TIME_OK}, false) GROUP BY ALL
), chained AS (
  SELECT *, lag(load_date) OVER w AS previous_load_date, lag(latest_forecast_date) OVER w AS previous_forecast_date
  FROM loads WINDOW w AS (PARTITION BY country, region ORDER BY load_date)
)
SELECT * FROM chained WHERE latest_forecast_date < previous_forecast_date
"""

MATCH_INCOMING_KEYS_SQL = f"""
WITH incoming AS (SELECT DISTINCT country, region FROM flat_forecasts WHERE {_KEPT})
SELECT h.country, h.region, h.forecast_date, h.time, h.dw_source_create_nm, h.dw_create_ts,
  EXISTS (SELECT 1 FROM incoming i WHERE i.country = h.country AND i.region = h.region) AS matched
FROM forecast_history h
WHERE h.dw_last_effective_dt = DATE '9999-12-31' AND coalesce(h.dw_current_version_ind, false)
"""

SCD2_EXPIRE_SQL = f"""
WITH incoming AS (SELECT DISTINCT country, region FROM flat_forecasts WHERE {_KEPT}),
marked AS (
  SELECT h.*, h.dw_last_effective_dt = DATE '9999-12-31' AND coalesce(h.dw_current_version_ind, false)
    AND EXISTS (SELECT 1 FROM incoming i WHERE i.country = h.country AND i.region = h.region) AS hit
  FROM forecast_history h
)
SELECT * EXCLUDE (hit, dw_last_update_ts, dw_last_effective_dt, dw_current_version_ind, dw_logical_delete_ind),
  CASE WHEN hit THEN TIMESTAMPTZ '2026-03-01 09:20:00+00' ELSE dw_last_update_ts END AS dw_last_update_ts,
  CASE WHEN hit THEN DATE '2026-03-01' ELSE dw_last_effective_dt END AS dw_last_effective_dt,
  CASE WHEN hit THEN false ELSE dw_current_version_ind END AS dw_current_version_ind,
  CASE WHEN hit THEN true ELSE dw_logical_delete_ind END AS dw_logical_delete_ind
FROM marked
"""

UNION_RETRY_SQL = f"""
SELECT * FROM flat_forecasts
WHERE {_UTC_DAY} = (SELECT min({_UTC_DAY}) FROM flat_forecasts)
UNION ALL BY NAME SELECT * FROM flat_rerun
"""

LOAD_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {_UTC_DAY} AS load_date, coalesce({_KEPT}, false) AS k FROM flat_forecasts)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE k) AS kept_rows,
  count(*) FILTER (WHERE NOT k) AS dropped_rows, count(DISTINCT filename) AS files,
  count(DISTINCT CASE WHEN k THEN (country, region) END) AS locations,
  count(*) FILTER (WHERE k AND ({_ANY_BAD})) AS uncastable_rows,
  coalesce(bool_or(k AND ({_ANY_BAD})), false) AS fails
FROM r GROUP BY load_date
"""

# Work set of the daily replay: FLAT rows by UTC load date, parked rows joining the first day.
_WORK = f"""
  SELECT *, {_UTC_DAY} AS load_date FROM flat_forecasts
  UNION ALL BY NAME
  SELECT *, (SELECT min({_UTC_DAY}) FROM flat_forecasts) AS load_date FROM flat_rerun
"""

RETRY_QUEUE_SQL = f"""
WITH work AS ({_WORK}),
first_bad AS (SELECT min(load_date) AS d FROM work WHERE ({_KEPT}) AND ({_ANY_BAD}))
SELECT * EXCLUDE (load_date) FROM work WHERE load_date >= (SELECT d FROM first_bad)
"""

_FIRST_DAY_CONFORMED = CONFORM_FORECAST_SQL + f"""
  AND load_date = (SELECT min({_UTC_DAY}) FROM flat_forecasts)
"""

SCD2_INSERT_SQL = f"""
SELECT * FROM forecast_history
UNION ALL BY NAME
SELECT * FROM ({_FIRST_DAY_CONFORMED})
"""

SCD2_APPLY_SQL = f"""
WITH batch AS ({_FIRST_DAY_CONFORMED}),
keys AS (SELECT DISTINCT country, region, dw_create_ts AS clock, dw_first_effective_dt AS day FROM batch),
marked AS (
  SELECT h.*, k.clock, k.day,
    h.dw_last_effective_dt = DATE '9999-12-31' AND coalesce(h.dw_current_version_ind, false) AND k.clock IS NOT NULL AS hit
  FROM forecast_history h LEFT JOIN keys k ON h.country = k.country AND h.region = k.region
)
SELECT * EXCLUDE (hit, clock, day, dw_last_update_ts, dw_last_effective_dt, dw_current_version_ind, dw_logical_delete_ind),
  CASE WHEN hit THEN clock ELSE dw_last_update_ts END AS dw_last_update_ts,
  CASE WHEN hit THEN day ELSE dw_last_effective_dt END AS dw_last_effective_dt,
  CASE WHEN hit THEN false ELSE dw_current_version_ind END AS dw_current_version_ind,
  CASE WHEN hit THEN true ELSE dw_logical_delete_ind END AS dw_logical_delete_ind
FROM marked
UNION ALL BY NAME
SELECT * FROM batch
"""

QUEUE_REPORT_SQL = f"""
WITH q AS ({RETRY_QUEUE_SQL}),
r AS (SELECT *, {_UTC_DAY} AS load_date, coalesce({_KEPT}, false) AS k FROM q),
b AS (
  SELECT load_date, min({{'column_name': column_name, 'text': text, 'filename': filename}}) AS blk
  FROM ({UNCASTABLE_VALUES_SQL.replace("FROM flat_forecasts", "FROM q")}) GROUP BY load_date
)
SELECT r.load_date, count(*) AS rows, count(*) FILTER (WHERE k) AS kept_rows,
  count(*) FILTER (WHERE k AND ({_ANY_BAD})) AS uncastable_rows,
  any_value(b.blk)['column_name'] AS blocking_column, any_value(b.blk)['text'] AS blocking_text,
  any_value(b.blk)['filename'] AS blocking_file
FROM r LEFT JOIN b USING (load_date) GROUP BY r.load_date
"""

ROLLBACK_HISTORY_SQL = """
SELECT * EXCLUDE (undone) REPLACE (
    CASE WHEN undone THEN NULL ELSE dw_last_update_ts END AS dw_last_update_ts,
    CASE WHEN undone THEN DATE '9999-12-31' ELSE dw_last_effective_dt END AS dw_last_effective_dt,
    CASE WHEN undone THEN true ELSE dw_current_version_ind END AS dw_current_version_ind,
    CASE WHEN undone THEN false ELSE dw_logical_delete_ind END AS dw_logical_delete_ind
)
FROM (
    SELECT *, coalesce(dw_last_update_ts >= TIMESTAMPTZ '2025-12-20 00:00:00+00', false) AS undone
    FROM forecast_history WHERE coalesce(dw_create_ts < TIMESTAMPTZ '2025-12-20 00:00:00+00', true)
)
"""
