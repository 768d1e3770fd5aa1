"""Invariants of the daily replay over the real tables."""

from collections import Counter

from pyspark.sql import functions as F

from oracle import _norm
from skyfold import spec
from skyfold.operators import conform, scd2
from skyfold.plans import layers


def test_replay_invariants(spark, data_dir):
    seed = spark.read.parquet(f"{data_dir}/forecast_history.parquet").select(*spec.HISTORY_COLUMNS)
    flat = spark.read.parquet(f"{data_dir}/flat_forecasts.parquet")
    rerun = spark.read.parquet(f"{data_dir}/flat_rerun.parquet")
    work = scd2.daily_batches(flat, "09:20", queue=rerun)
    failed = scd2.first_failing_batch(work)
    applied = work if failed is None else work.where(F.col(scd2.SEQ) < failed)
    kept = conform.require_not_null(applied)
    history = layers.flat_to_history(spark, data_dir)

    # HISTORY grows by exactly the kept rows of the applied batches.
    assert history.count() == seed.count() + kept.count()

    # Every location a batch touched ends with current rows from a single load.
    touched = kept.select("country", "region").distinct()
    loads = (
        scd2.current_versions(history).join(touched, ["country", "region"], "left_semi")
        .groupBy("country", "region").agg(F.count_distinct("dw_create_ts").alias("n"))
    )
    assert loads.where("n > 1").count() == 0
    assert loads.count() == touched.count()

    # Rows that were already closed are carried over unchanged.
    bag = lambda df: Counter(tuple(_norm(v) for v in r) for r in df.collect())
    closed_before = seed.where(~F.coalesce(scd2.is_current(), F.lit(False)))
    assert not bag(closed_before) - bag(history)
