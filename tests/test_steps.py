"""Steps that store their result or report on it."""

import logging

import pytest
from pyspark.sql import functions as F

from skyfold.operators import conform
from skyfold.plans import layers
from skyfold.sources.store import HistoryTable


@pytest.fixture(scope="module")
def blocked_dir(spark, small_dir, tmp_path_factory):
    """The feed's tables with a made-up bad value in the newest file."""
    root = str(tmp_path_factory.mktemp("blocked"))
    for name in ("flat_rerun", "forecast_history"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    flat = spark.read.parquet(f"{small_dir}/flat_forecasts.parquet")
    newest = conform.require_not_null(flat).orderBy(F.desc("dw_createts")).first()
    wrong = F.when(F.col("filename") == newest.filename, F.lit("n/a")).otherwise(F.col("temp_c"))
    flat.withColumn("temp_c", wrong).write.parquet(f"{root}/flat_forecasts.parquet")
    return root


def test_failing_batches_are_reported_with_date_column_and_file(spark, blocked_dir, caplog):
    data_dir = blocked_dir
    flat = spark.read.parquet(f"{data_dir}/flat_forecasts.parquet")
    with caplog.at_level(logging.WARNING):
        layers.conform_forecast(spark, data_dir)
    bad = {(r.load_date, r.column_name, r.text, r.filename) for r in conform.uncastable_values(flat).collect()}
    failed = [v for v in conform.judge_days(flat) if v.fails]
    assert failed and {v.day for v in failed} == {b[0] for b in bad}
    for v in failed:
        assert (v.day, v.column_name, v.text, v.filename) in bad
        assert any(str(v.day) in m and v.column_name in m and str(v.filename) in m for m in caplog.messages)
    dropped = {r.load_date: 0 for r in conform.dropped_rows_report(flat).collect()}
    for r in conform.dropped_rows_report(flat).collect():
        dropped[r.load_date] += r.dropped
    assert dropped == {v.day: v.dropped for v in conform.judge_days(flat) if v.dropped}


def test_one_batch_is_stored_once(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(HistoryTable, "__init__", lambda self, *a, _init=HistoryTable.__init__, **k: (_init(self, *a, **k), stored.append(self))[0])
    rows = layers.scd2_apply(spark, small_dir).count()
    table = stored[0]
    assert len(table.log.commits()) == 2 and table.read().count() == rows
    assert table.apply(layers._one_day(spark, small_dir, None), source="batch") is None  # replaying it changes nothing
    assert table.read().count() == rows


def test_parked_rows_are_stored(spark, blocked_dir):
    queue = layers.retry_queue(spark, blocked_dir)
    assert queue.count() > 0 and all("/_queue/" in path for path in queue.inputFiles())
