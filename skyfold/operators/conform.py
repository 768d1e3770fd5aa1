"""Validating, typing and stamping FLAT rows into HISTORY rows, and reports on what fails.

A FLAT row is kept when country, region, local_time and time are all non-NULL (empty
text passes). Kept rows are cast by the rules in :mod:`skyfold.functions.casts`; one
uncastable kept value fails the row's whole batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions import casts
from skyfold.functions.joins import join_small, materialize

LOAD_DATE = "load_date"

# Columns whose text is checked by the cast rules: the 34 numeric ones and the hour time.
CHECKED_COLUMNS = spec.NUMERIC_COLUMNS + ["time"]


def kept(df: DataFrame) -> Column:
    cond = F.lit(True)
    for c in spec.REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_not_null(flat: DataFrame) -> DataFrame:
    """FLAT rows that have country, region, local time and hour time; other rows are dropped."""
    return flat.where(kept(flat))


def with_load_date(flat: DataFrame) -> DataFrame:
    """Add the UTC date of ``dw_createts``: the daily batch a FLAT row belongs to."""
    return flat.withColumn(LOAD_DATE, casts.utc_date(F.col("dw_createts")))


def uncastable_flag(df: DataFrame) -> Column:
    """True when any checked column of the row holds uncastable text."""
    flags = [casts.decimal_uncastable(F.col(c)) for c in spec.NUMERIC_COLUMNS]
    flags.append(casts.time_uncastable(F.col("time")))
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def typed_columns(zone: str = "UTC") -> list[Column]:
    """HISTORY key and attribute columns cast from FLAT text (without the audit columns)."""
    cols = [
        F.col("country"),
        F.col("region"),
        casts.forecast_date(F.col("time")).alias("forecast_date"),
        casts.wall_clock(F.col("time"), zone).alias("time"),
    ]
    for c in spec.HISTORY_ATTRIBUTES:
        cols.append(casts.to_decimal(F.col(c)).alias(c) if c in spec.NUMERIC_COLUMNS else F.col(c))
    return cols


def stamp_columns(clock: Column, first_date: Column) -> list[Column]:
    """Audit columns of a new current version."""
    return [
        clock.cast("timestamp").alias("dw_create_ts"),
        F.lit(None).cast("timestamp").alias("dw_last_update_ts"),
        first_date.cast("date").alias("dw_first_effective_dt"),
        F.lit(spec.OPEN_END_DATE).cast("date").alias("dw_last_effective_dt"),
        F.col("filename").alias("dw_source_create_nm"),
        F.lit(False).alias("dw_logical_delete_ind"),
        F.lit(True).alias("dw_current_version_ind"),
    ]


def first_uncastable(df: DataFrame) -> Column:
    """``struct<column_name, text>`` of the row's first checked column with uncastable text, or NULL."""
    bad = lambda c: casts.time_uncastable(F.col(c)) if c == "time" else casts.decimal_uncastable(F.col(c))
    return F.coalesce(*[F.when(bad(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))) for c in CHECKED_COLUMNS])


@dataclass(frozen=True)
class DayVerdict:
    """How a UTC load date fares: rows without a required field, and what blocks the others, if anything."""

    day: dt.date
    dropped: int
    column_name: str | None
    text: str | None
    filename: str | None

    @property
    def fails(self) -> bool:
        return self.column_name is not None


def judge_days(flat: DataFrame) -> list[DayVerdict]:
    """The verdict on each load date, in one aggregation."""
    rows = with_load_date(flat).select(
        LOAD_DATE, "filename", kept(flat).alias("_kept"), F.when(kept(flat), first_uncastable(flat)).alias("_bad")
    )
    found = F.when(F.col("_bad").isNotNull(), F.struct("_bad.column_name", "_bad.text", "filename"))
    days = rows.groupBy(LOAD_DATE).agg(F.count_if(~F.col("_kept")).alias("dropped"), F.min(found).alias("_first"))
    return [DayVerdict(*r) for r in days.select(LOAD_DATE, "dropped", "_first.*").orderBy(LOAD_DATE).collect()]


def conform_daily(flat: DataFrame, verdicts: list[DayVerdict], hh_mm: str = "09:20", zone: str = "UTC") -> DataFrame:
    """Kept FLAT rows as HISTORY rows. Each UTC load date is a batch; those that fail are left out.

    A batch must be judged as a whole before any of its rows can pass, so ``verdicts`` (see
    :func:`judge_days`) come from a pass of their own; the rows are never shuffled.
    """
    day = F.col(LOAD_DATE)
    failed = [v.day for v in verdicts if v.fails]
    good = with_load_date(require_not_null(flat)).where(~day.isin(failed) if failed else F.lit(True))
    return good.select(*typed_columns(zone), *stamp_columns(casts.batch_clock(day, hh_mm), day))


def unpivot_text(df: DataFrame, columns: list[str], ids: list[str]) -> DataFrame:
    """Long form ``(ids..., column_name, text)`` of text columns."""
    return df.unpivot(ids, columns, "column_name", "text")


def cast_decimal_report(flat: DataFrame) -> DataFrame:
    """One row per distinct (column, text) of the numeric columns with its decimal value.

    Counting happens before casting, with map-side partial aggregation, so every distinct
    text is cast once.
    """
    counted = (
        unpivot_text(flat.select(*spec.NUMERIC_COLUMNS), spec.NUMERIC_COLUMNS, [])
        .where(F.col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    value = casts.to_decimal(F.col("text"))
    return counted.select("column_name", "text", value.alias("value"), value.isNotNull().alias("castable"), "n")


def uncastable_values(flat: DataFrame) -> DataFrame:
    """Per load date, file, column and text: kept values that cannot be cast, with counts."""
    rows = with_load_date(require_not_null(flat)).select(LOAD_DATE, "filename", *CHECKED_COLUMNS)
    long = unpivot_text(rows, CHECKED_COLUMNS, [LOAD_DATE, "filename"])
    bad = F.when(F.col("column_name") == "time", casts.time_uncastable(F.col("text"))).otherwise(
        casts.decimal_uncastable(F.col("text"))
    )
    return (
        long.where(bad)
        .groupBy(LOAD_DATE, "filename", "column_name", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def without_bad_files(flat: DataFrame, bad: DataFrame) -> DataFrame:
    """FLAT rows but those of files with an uncastable value; ``bad`` lists these (see :func:`uncastable_values`)."""
    files = bad.select(LOAD_DATE, "filename").distinct()
    return join_small(with_load_date(flat), files, [LOAD_DATE, "filename"], "left_anti").select(*flat.columns)


def correct(flat: DataFrame, corrections: DataFrame) -> DataFrame:
    """FLAT rows with single values replaced.

    ``corrections`` has ``load_date, filename, column_name, text`` and ``value``; where a file of that
    date has the text in that column, the value takes its place.
    """
    place = lambda column, text: F.concat_ws(":", column, text)
    entry = F.struct(place(F.col("column_name"), F.col("text")), "value")
    by_file = corrections.groupBy(LOAD_DATE, "filename").agg(F.map_from_entries(F.collect_set(entry)).alias("_new"))
    rows = join_small(with_load_date(flat), by_file, [LOAD_DATE, "filename"], "left")

    def corrected(name: str) -> Column:
        here = place(F.lit(name), F.col(name))
        found = F.col(name).isNotNull() & F.map_contains_key("_new", here)
        return F.when(found, F.element_at("_new", here)).otherwise(F.col(name)).alias(name)

    return rows.select(*[corrected(c) if c in CHECKED_COLUMNS else F.col(c) for c in spec.FLAT_COLUMNS])


def time_casts(flat: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """Each distinct hour text with its validity, date, UTC instant and instant in ``zone``."""
    texts = flat.select(F.col("time").alias("time_text")).where(F.col("time_text").isNotNull()).distinct()
    utc = casts.wall_clock(F.col("time_text"), "UTC")
    valid = utc.isNotNull()
    return texts.select(
        "time_text",
        valid.alias("valid"),
        F.when(valid, casts.forecast_date(F.col("time_text"))).alias("forecast_date"),
        utc.alias("time_utc"),
        F.when(valid, casts.wall_clock(F.col("time_text"), zone)).alias("time_la"),
    )


def dropped_rows_report(flat: DataFrame) -> DataFrame:
    """Per load date and file: rows the not-null rule drops and which required fields they miss."""
    dropped = with_load_date(flat).where(~kept(flat))
    aggs = [F.count(F.lit(1)).alias("dropped")] + [
        F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in spec.REQUIRED_COLUMNS
    ]
    return dropped.groupBy(LOAD_DATE, "filename").agg(*aggs)


def distinct_locations(flat: DataFrame) -> DataFrame:
    """Distinct exact (country, region) of kept FLAT rows."""
    return require_not_null(flat).select(*spec.LOCATION_KEY).distinct()


def valid_timed_rows(flat: DataFrame) -> DataFrame:
    """Kept rows whose hour text is valid, with typed ``forecast_date`` and ``time``."""
    rows = require_not_null(flat)
    return rows.select(
        "country", "region", "filename", "dw_createts",
        casts.forecast_date(F.col("time")).alias("forecast_date"),
        casts.wall_clock(F.col("time")).alias("time"),
    ).where(F.col("time").isNotNull())


SORT_KEY = ["country", "region", "forecast_date", "time"]


def _sort_order() -> list[Column]:
    return [F.col("country").asc(), F.col("region").asc(), F.col("forecast_date").asc(), F.col("time").desc()]


def sort_forecasts(flat: DataFrame) -> DataFrame:
    """Kept rows ordered by location and date ascending and hour descending, with their rank.

    ``pos`` is 1 plus the number of rows strictly earlier, so equal keys share it. The rank
    is computed without gathering all rows in one task: rows are first counted per
    distinct sort key (map-side combine), the keys are range-partitioned, each range's total is
    summed into an offset (one number per range), and a window ranks the keys of each range. Rows meet their key's rank in an
    equi-join. Its method is fixed, since Spark would take compressed rows for a small table and broadcast all of them.
    """
    rows = valid_timed_rows(flat).select(*SORT_KEY, "filename")
    keys = rows.groupBy(*SORT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_sorted_keys(keys)
    return rows.hint("merge").join(ranked, SORT_KEY, "inner").select(*SORT_KEY, "filename", "pos")


def rank_sorted_keys(keys: DataFrame) -> DataFrame:
    """Attach ``pos`` (1 + count of earlier rows) to counted, distinct sort keys."""
    spark = keys.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = materialize(
        keys.repartitionByRange(n_parts, *_sort_order()).withColumn("_part", F.spark_partition_id())
    )
    totals = parted.groupBy("_part").agg(F.sum("_n").alias("_total"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select("_part", (F.sum("_total").over(w) - F.col("_total")).alias("_offset"))
    before = Window.partitionBy("_part").orderBy(*_sort_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = parted.withColumn("_before", F.sum("_n").over(before) - F.col("_n"))
    return with_local.join(F.broadcast(offsets), "_part").select(
        *SORT_KEY, (F.col("_offset") + F.col("_before") + 1).cast("long").alias("pos")
    )


def late_arrivals(flat: DataFrame) -> DataFrame:
    """Loads whose newest forecast date is earlier than the location's previous load's.

    Rows are first reduced to one per location and load date (map-side combine), so the
    per-location window runs over days, not hourly rows, even for a hot location.
    """
    per_load = (
        valid_timed_rows(flat)
        .withColumn(LOAD_DATE, casts.utc_date(F.col("dw_createts")))
        .groupBy("country", "region", LOAD_DATE)
        .agg(F.max("forecast_date").alias("latest_forecast_date"))
    )
    w = Window.partitionBy("country", "region").orderBy(LOAD_DATE)
    return (
        per_load.withColumn("previous_load_date", F.lag(LOAD_DATE).over(w))
        .withColumn("previous_forecast_date", F.lag("latest_forecast_date").over(w))
        .where(F.col("latest_forecast_date") < F.col("previous_forecast_date"))
        .select("country", "region", LOAD_DATE, "latest_forecast_date", "previous_load_date", "previous_forecast_date")
    )


def load_summary(flat: DataFrame) -> DataFrame:
    """Per daily batch (UTC load date): rows, kept and dropped rows, files, locations, and
    whether the batch fails on an uncastable kept value. One row per day, computed in one
    aggregation with map-side combine."""
    rows = with_load_date(flat).withColumn("_kept", kept(flat))
    bad = F.col("_kept") & uncastable_flag(flat)
    loc = F.when(F.col("_kept"), F.struct("country", "region"))
    return rows.groupBy(LOAD_DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_kept").alias("kept_rows"),
        F.count_if(~F.col("_kept")).alias("dropped_rows"),
        F.count_distinct("filename").alias("files"),
        F.count_distinct(loc).alias("locations"),
        F.count_if(bad).alias("uncastable_rows"),
        F.coalesce(F.bool_or(bad), F.lit(False)).alias("fails"),
    )


def queue_report(parked: DataFrame) -> DataFrame:
    """Per UTC load date of parked FLAT rows: how many rows wait, how many are kept and
    uncastable, and one blocking value (the least column name, then text, then file).
    One combining aggregation over the parked rows; the blocking value is the minimum of a
    struct, so no group is collected."""
    rows = with_load_date(parked).withColumn("_kept", kept(parked))
    blocking = uncastable_values(parked).select(
        LOAD_DATE, F.struct("column_name", "text", "filename").alias("_b")
    ).groupBy(LOAD_DATE).agg(F.min("_b").alias("_b"))
    counts = rows.groupBy(LOAD_DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_kept").alias("kept_rows"),
        F.count_if(F.col("_kept") & uncastable_flag(parked)).alias("uncastable_rows"),
    )
    return counts.join(blocking, LOAD_DATE, "left").select(
        LOAD_DATE, "rows", "kept_rows", "uncastable_rows",
        F.col("_b.column_name").alias("blocking_column"),
        F.col("_b.text").alias("blocking_text"),
        F.col("_b.filename").alias("blocking_file"),
    )
