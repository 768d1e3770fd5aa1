"""Type-2 versioning of HISTORY.

A version is every row one document gave in one load. Loading a batch expires every
current row (end date 9999-12-31 and current flag true) of each location present in
the batch, stamping the update time and end date with the batch's clock and date and
marking it deleted, then adds every kept batch row as a current version. There is no
change detection or de-duplication: identical data makes a new version, and a late,
older forecast still replaces a newer one.

:func:`replay` applies any number of ordered batches in one set-based pass instead of a
loop: a row is expired by the first later batch that holds its location, so it is
enough to know, per location, the sequence of batches that contain it. Those per-batch
location lists are small (locations x batches) and are joined to the rows after a size
check, so the rows themselves never shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions import casts
from skyfold.functions.joins import join_small, materialize
from skyfold.operators import conform
from skyfold.sources.tables import as_flat, as_history

SEQ, DAY, CLOCK = "_batch_seq", "_batch_day", "_batch_clock"


def is_current() -> Column:
    """Open version: end date 9999-12-31 and current flag true (a NULL flag counts as false)."""
    return (F.col("dw_last_effective_dt") == F.lit(spec.OPEN_END_DATE).cast("date")) & F.coalesce(
        F.col("dw_current_version_ind"), F.lit(False)
    )


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(is_current())


def split_current(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows, all other rows) of HISTORY."""
    cur = is_current()
    return history.where(cur), history.where(~F.coalesce(cur, F.lit(False)))


def _expired_by(next_seq: str, next_day: str, next_clock: str) -> list[Column]:
    hit = F.col(next_seq).isNotNull()
    replaced = {
        "dw_last_update_ts": F.when(hit, F.col(next_clock)).otherwise(F.col("dw_last_update_ts")),
        "dw_last_effective_dt": F.when(hit, F.col(next_day)).otherwise(F.col("dw_last_effective_dt")),
        "dw_current_version_ind": F.when(hit, F.lit(False)).otherwise(F.col("dw_current_version_ind")),
        "dw_logical_delete_ind": F.when(hit, F.lit(True)).otherwise(F.col("dw_logical_delete_ind")),
    }
    return [replaced[c].cast(spec.HISTORY_SCHEMA[c].dataType).alias(c) if c in replaced else F.col(c) for c in spec.HISTORY_COLUMNS]


def expire(history: DataFrame, keys: DataFrame, clock: Column, day: Column) -> DataFrame:
    """Expire the current rows whose exact (country, region) occurs in ``keys``; others unchanged."""
    marked = keys.select(*spec.LOCATION_KEY).distinct().select(
        *spec.LOCATION_KEY, F.lit(0).alias("_hit_seq"), clock.cast("timestamp").alias("_hit_clock"),
        day.cast("date").alias("_hit_day"),
    )
    matched = join_small(as_history(history), marked, spec.LOCATION_KEY, "left")
    hit = matched.withColumn("_hit_seq", F.when(is_current(), F.col("_hit_seq")))
    return hit.select(*_expired_by("_hit_seq", "_hit_day", "_hit_clock"))


def match_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Current rows of HISTORY with ``matched``: whether their location occurs in ``keys``."""
    marked = keys.select(*spec.LOCATION_KEY).distinct().withColumn("_m", F.lit(True))
    return join_small(current_versions(history), marked, spec.LOCATION_KEY, "left").select(
        "country", "region", "forecast_date", "time", "dw_source_create_nm", "dw_create_ts",
        F.coalesce(F.col("_m"), F.lit(False)).alias("matched"),
    )


@dataclass
class ReplayResult:
    """Outcome of applying ordered batches to HISTORY.

    ``rows`` holds every row that was current before, expired or not, and every row the
    batches added, some of them superseded by a later batch of the same run. ``parked``
    holds the FLAT rows of the first failing batch and of every batch after it (they wait in
    the retry queue). ``failed_seq`` is that batch, or None.
    """

    rows: DataFrame
    parked: DataFrame
    failed_seq: int | None


@dataclass(frozen=True)
class Batch:
    seq: int
    day: dt.date
    kept: int
    dropped: int
    fails: bool


@dataclass(frozen=True)
class LoadResult:
    """The batches of a run in order: how many rows each keeps and drops, and which fails first."""

    batches: list[Batch]

    @property
    def failed_seq(self) -> int | None:
        return next((b.seq for b in self.batches if b.fails), None)

    @property
    def applied(self) -> list[Batch]:
        """The batches before the first failing one."""
        failed = self.failed_seq
        return [b for b in self.batches if failed is None or b.seq < failed]

    @property
    def dropped(self) -> int:
        return sum(b.dropped for b in self.applied)


def judge_batches(work: DataFrame) -> LoadResult:
    """Count the rows of each batch (one per load date) and see whether it fails.

    A batch fails when a kept row holds an uncastable value; dropped rows lack a required field.
    """
    kept = conform.kept(work)
    rows = work.groupBy(SEQ).agg(
        F.min(DAY).alias("day"), F.count_if(kept).alias("kept"), F.count_if(~kept).alias("dropped"),
        F.coalesce(F.bool_or(kept & conform.uncastable_flag(work)), F.lit(False)).alias("fails"),
    ).collect()
    return LoadResult(sorted((Batch(*r) for r in rows), key=lambda b: b.seq))


def first_failing_batch(work: DataFrame):
    """The smallest batch sequence holding a kept row with an uncastable value, or None."""
    return judge_batches(work).failed_seq


def applied_rows(work: DataFrame, failed_seq) -> DataFrame:
    """The rows of the batches before the failing one; all if no batch fails."""
    return work if failed_seq is None else work.where(F.col(SEQ) < F.lit(failed_seq))


def parked_rows(work: DataFrame, failed_seq) -> DataFrame:
    """The rows of the failing batch and of every later one; none if no batch fails."""
    return work.where(F.lit(False) if failed_seq is None else F.col(SEQ) >= F.lit(failed_seq))


def new_versions(work: DataFrame, zone: str = "UTC") -> DataFrame:
    """Kept FLAT rows of tagged batches as current HISTORY rows, with their batch."""
    return conform.require_not_null(work).select(
        *conform.typed_columns(zone), *conform.stamp_columns(F.col(CLOCK), F.col(DAY)), SEQ
    )


def expire_by_later_loads(rows: DataFrame, load: str) -> DataFrame:
    """HISTORY from the rows that each load stored, ``load`` naming and ordering the loads.

    A current row is expired by the next load that has its location. Only the loads of each
    location are compared; the rows meet the result in one join.
    """
    loads = rows.where(is_current()).groupBy(*spec.LOCATION_KEY, load).agg(
        F.min("dw_first_effective_dt").alias("day"), F.min("dw_create_ts").alias("clock")
    )
    w = Window.partitionBy(*spec.LOCATION_KEY).orderBy(load)
    replaced = loads.select(
        *spec.LOCATION_KEY, load, F.lead("day").over(w).alias("_next_day"), F.lead("clock").over(w).alias("_next_clock")
    ).where("_next_day is not null")
    matched = join_small(rows, replaced, [*spec.LOCATION_KEY, load], "left")
    hit = matched.withColumn("_hit", F.when(is_current(), F.col("_next_day")))
    return hit.select(*_expired_by("_hit", "_next_day", "_next_clock"))


def undo_loads(history: DataFrame, before) -> DataFrame:
    """HISTORY without the loads made at or after the instant ``before``.

    Their rows go, and the rows that they had expired are current again.
    """
    instant = F.lit(before).cast("timestamp")
    reopen = F.coalesce(F.col("dw_last_update_ts") >= instant, F.lit(False))
    opened = {
        "dw_last_update_ts": F.lit(None),
        "dw_last_effective_dt": F.lit(spec.OPEN_END_DATE).cast("date"),
        "dw_current_version_ind": F.lit(True),
        "dw_logical_delete_ind": F.lit(False),
    }
    kept = as_history(history).where(F.coalesce(F.col("dw_create_ts") < instant, F.lit(True)))
    return kept.select(*[F.when(reopen, opened[c]).otherwise(F.col(c)).alias(c) if c in opened else c for c in kept.columns])


def replay(current: DataFrame, work: DataFrame, zone: str = "UTC") -> ReplayResult:
    """Apply batches of FLAT rows to the current HISTORY rows, in batch order.

    ``work`` holds FLAT rows with ``_batch_seq`` (order), ``_batch_day`` (load date) and
    ``_batch_clock`` (run clock). A batch that holds an uncastable kept value fails and is
    parked with everything after it, because parked rows join the next batch, which
    therefore fails too, and so on.
    """
    failed = first_failing_batch(work)
    applied = applied_rows(work, failed)
    rows = new_versions(applied, zone)
    # Locations by batch: small (locations x batches); stored once, both key sets below
    # derive from it without another pass over the work set.
    batches = materialize(conform.require_not_null(applied).select(*spec.LOCATION_KEY, SEQ, DAY, CLOCK).distinct())
    w = Window.partitionBy(*spec.LOCATION_KEY).orderBy(SEQ)
    following = batches.select(
        *spec.LOCATION_KEY,
        SEQ,
        F.lead(SEQ).over(w).alias("_next_seq"),
        F.lead(DAY).over(w).alias("_next_day"),
        F.lead(CLOCK).over(w).alias("_next_clock"),
    )
    first = batches.groupBy(*spec.LOCATION_KEY).agg(F.min(F.struct(SEQ, DAY, CLOCK)).alias("_f")).select(
        *spec.LOCATION_KEY,
        F.col(f"_f.{SEQ}").alias("_next_seq"),
        F.col(f"_f.{DAY}").alias("_next_day"),
        F.col(f"_f.{CLOCK}").alias("_next_clock"),
    )

    following_batch = _expired_by("_next_seq", "_next_day", "_next_clock")
    added = join_small(rows, following, spec.LOCATION_KEY + [SEQ], "inner").select(*following_batch)
    before = join_small(as_history(current), first, spec.LOCATION_KEY, "left").select(*following_batch)

    return ReplayResult(
        rows=before.unionByName(added),
        parked=as_flat(parked_rows(work, failed)),
        failed_seq=failed,
    )


def daily_batches(flat: DataFrame, hh_mm: str = "09:20", queue: DataFrame | None = None) -> DataFrame:
    """Tag FLAT rows with their daily batch: the UTC load date, in date order, clocked at ``hh_mm``.

    ``queue`` rows (parked by an earlier failed run) join the first batch. With no new rows
    they form a batch of their own, dated by their latest load date, so a retry without
    new input still takes them in.
    """
    day = casts.utc_date(F.col("dw_createts"))
    tagged = flat.select(*spec.FLAT_COLUMNS).withColumn(DAY, day)
    tagged = tagged.withColumn(SEQ, F.unix_date(F.col(DAY)).cast("long")).withColumn(
        CLOCK, casts.batch_clock(F.col(DAY), hh_mm)
    )
    if queue is None:
        return tagged
    first = tagged.agg(F.min(DAY).alias("d")).collect()[0]["d"]
    if first is None:
        first = queue.agg(F.max(day).alias("d")).collect()[0]["d"]
    if first is None:
        return tagged
    q = queue.select(*spec.FLAT_COLUMNS).withColumn(DAY, F.lit(first).cast("date"))
    q = q.withColumn(SEQ, F.unix_date(F.col(DAY)).cast("long")).withColumn(CLOCK, casts.batch_clock(F.col(DAY), hh_mm))
    return tagged.unionByName(q)


def single_batch(flat: DataFrame, clock, day, seq: int = 0) -> DataFrame:
    """Tag all FLAT rows as one batch with the given clock and date."""
    return (
        flat.select(*spec.FLAT_COLUMNS)
        .withColumn(SEQ, F.lit(seq).cast("long"))
        .withColumn(DAY, F.lit(day).cast("date"))
        .withColumn(CLOCK, F.lit(clock).cast("timestamp"))
    )


def apply_batches(history: DataFrame, work: DataFrame, zone: str = "UTC") -> tuple[DataFrame, ReplayResult]:
    """HISTORY after applying the tagged batches of ``work``, and the replay details."""
    cur, others = split_current(history)
    result = replay(cur, work, zone)
    return as_history(others).unionByName(result.rows), result


def version_timeline(history: DataFrame) -> DataFrame:
    """One row per stored version with its hour count, forecast-hour span and current flag."""
    key = ["country", "region", "dw_create_ts", "dw_source_create_nm", "dw_first_effective_dt", "dw_last_effective_dt"]
    return history.groupBy(*key).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("time").alias("first_hour"),
        F.max("time").alias("last_hour"),
        F.coalesce(F.bool_or(F.coalesce(F.col("dw_current_version_ind"), F.lit(False))), F.lit(False)).alias("current"),
    )


def version_changes(history: DataFrame) -> DataFrame:
    """Per location and load: how many forecast hours changed against the location's previous load.

    A load is a location's rows sharing ``dw_create_ts``. Loads are ordered per location
    (a window over the small table of loads, not over rows), and each is compared hour by
    hour with the one before it. Each load's hours are first reduced to the sorted set of
    their rows' value hashes (so repeated rows never pair up); the two sides then meet in
    one full join on location, load and hour. The first load of a location gives no row.

    The set of an hour's distinct value hashes is compared through a fingerprint (count,
    sum, least and greatest hash), built by two combining aggregations, so no group is ever
    collected into a list, however many documents one location has in one load.
    """
    values = F.xxhash64(*[F.col(c) for c in spec.HISTORY_ATTRIBUTES], F.col("forecast_date"))
    loc = ["country", "region"]
    key = loc + ["dw_create_ts", "time"]
    distinct_values = (
        history.where(F.col("dw_create_ts").isNotNull())
        .select(*key, values.alias("_h"))
        .distinct()
    )
    hours = distinct_values.groupBy(*key).agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("_h").cast("decimal(38,0)")).alias("total"),
            F.min("_h").alias("least"),
            F.max("_h").alias("greatest"),
        ).alias("_set")
    )
    loads = history.where(F.col("dw_create_ts").isNotNull()).select(*loc, "dw_create_ts").distinct()
    order = Window.partitionBy(*loc).orderBy("dw_create_ts")
    links = loads.select(*loc, F.col("dw_create_ts").alias("_load"), F.lag("dw_create_ts").over(order).alias("_prev")).where(
        F.col("_prev").isNotNull()
    )
    new = hours.join(links.withColumnRenamed("_load", "dw_create_ts"), loc + ["dw_create_ts"]).select(
        *loc, F.col("dw_create_ts").alias("_load"), "time", F.col("_set").alias("_new")
    )
    old = hours.join(links.withColumnRenamed("_prev", "dw_create_ts"), loc + ["dw_create_ts"]).select(
        *loc, "_load", "time", F.col("_set").alias("_old")
    )
    pairs = new.join(old, loc + ["_load", "time"], "full_outer")
    both = F.col("_new").isNotNull() & F.col("_old").isNotNull()
    return pairs.groupBy(*loc, F.col("_load").alias("dw_create_ts")).agg(
        F.count_if(F.col("_new").isNotNull()).alias("hours"),
        F.count_if(both & (F.col("_new") != F.col("_old"))).alias("hours_changed"),
        F.count_if(F.col("_old").isNull()).alias("hours_added"),
        F.count_if(F.col("_new").isNull()).alias("hours_removed"),
    )


def as_of(history: DataFrame, day) -> DataFrame:
    """Rows active on ``day``: first effective date <= day < last effective date."""
    d = F.lit(day).cast("date")
    return history.where((F.col("dw_first_effective_dt") <= d) & (d < F.col("dw_last_effective_dt")))


def integrity_violations(history: DataFrame) -> DataFrame:
    """Locations breaking the type-2 rules, one row per location and broken rule."""
    open_end = F.col("dw_last_effective_dt") == F.lit(spec.OPEN_END_DATE).cast("date")
    cur = F.col("dw_current_version_ind")
    deleted = F.col("dw_logical_delete_ind")
    mismatch = cur.isNull() | deleted.isNull() | F.coalesce(open_end != cur, F.lit(True)) | (deleted == cur)
    inverted = F.col("dw_first_effective_dt") > F.col("dw_last_effective_dt")
    per_location = history.groupBy(*spec.LOCATION_KEY).agg(
        F.count_if(mismatch).alias("open_flag_mismatch"),
        F.count_if(F.coalesce(inverted, F.lit(False))).alias("inverted_interval"),
        F.count_distinct(F.when(F.coalesce(cur, F.lit(False)), F.col("dw_create_ts"))).alias("multiple_current_loads"),
    )
    rules = F.array(
        F.struct(F.lit("open_flag_mismatch").alias("rule"), F.col("open_flag_mismatch").cast("long").alias("n")),
        F.struct(F.lit("inverted_interval").alias("rule"), F.col("inverted_interval").cast("long").alias("n")),
        F.struct(F.lit("multiple_current_loads").alias("rule"), F.col("multiple_current_loads").cast("long").alias("n")),
    )
    long = per_location.select(*spec.LOCATION_KEY, F.inline(rules))
    broken = F.when(F.col("rule") == "multiple_current_loads", F.col("n") > 1).otherwise(F.col("n") > 0)
    return long.where(broken)


def key_violations(history: DataFrame) -> DataFrame:
    """Declared-key values held by more than one row (the key omits the hour)."""
    return (
        history.groupBy(*spec.HISTORY_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def constraint_counts(history: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per declared rule with its violation count (0 when nothing breaks it)."""
    hist = history.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.HISTORY_NOT_NULL]
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit("forecast_history").alias("table_name"),
                        F.lit(f"not_null:{c}").alias("rule"),
                        F.col(c).cast("long").alias("violations"),
                    )
                    for c in spec.HISTORY_NOT_NULL
                ]
            )
        )
    )
    too_long = raw.agg(F.count_if(F.char_length("filename") > spec.RAW_FILENAME_MAX).alias("v")).select(
        F.lit("raw_forecasts").alias("table_name"),
        F.lit("max_length:filename").alias("rule"),
        F.col("v").cast("long").alias("violations"),
    )
    return hist.unionByName(too_long)


def enforce_history_constraints(rows: DataFrame) -> DataFrame:
    """``rows`` unchanged, failing the job that writes them if a NOT NULL column is NULL.

    The check runs inside the writing job itself (no separate pass over the data).
    """
    ok = F.lit(True)
    for c in spec.HISTORY_NOT_NULL:
        ok = ok & F.col(c).isNotNull()
    message = "HISTORY row breaks a NOT NULL rule on " + ", ".join(spec.HISTORY_NOT_NULL)
    return rows.where(F.assert_true(ok, message).isNull())


def enforce_raw_constraints(rows: DataFrame) -> DataFrame:
    """``rows`` unchanged, failing the writing job if a file name is longer than the limit."""
    ok = F.coalesce(F.char_length("filename") <= spec.RAW_FILENAME_MAX, F.lit(True))
    return rows.where(F.assert_true(ok, f"RAW file name longer than {spec.RAW_FILENAME_MAX} characters").isNull())
