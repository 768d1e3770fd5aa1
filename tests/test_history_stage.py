"""The FLAT -> HISTORY stage over ten daily loads: expiry, repeats, late data, parking and retry."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.operators import conform, scd2
from skyfold.sources.store import AppendTable, CommitLog, HistoryTable
from skyfold.streaming import stages


# FLAT rows made up for the test: two hours per document, locations A and B.
def flat_rows(location: str, forecast_day: str, load_day: str, name: str, temp="1.5", local_time="2024-01-01 9:00"):
    rows = []
    for h in range(2):
        row = {c: None for c in spec.FLAT_COLUMNS}
        row.update(filename=name, source="Weather API", country="Testland", region=location, local_time=local_time,
                   latitude="1.25", longitude="2.5", temp_c=temp, time=f"{forecast_day} {h}:00",
                   dw_createts=dt.datetime.fromisoformat(f"{load_day} 01:00"))
        rows.append(tuple(row[c] for c in spec.FLAT_COLUMNS))
    return rows


STEPS = [
    # (load day, rows, fail the write, total, current, parked)
    ("2024-01-01", flat_rows("A", "2024-01-02", "2024-01-01", "a1") + flat_rows("B", "2024-01-02", "2024-01-01", "b1"), False, 4, 4, 0),
    ("2024-01-02", flat_rows("A", "2024-01-03", "2024-01-02", "a2"), False, 6, 4, 0),
    ("2024-01-02", flat_rows("A", "2024-01-03", "2024-01-02", "a2-again"), False, 8, 4, 0),
    ("2024-01-03", flat_rows("A", "2024-01-04", "2024-01-03", "a4") + flat_rows("A", "2024-01-05", "2024-01-03", "a5"), False, 12, 6, 0),
    ("2024-01-04", flat_rows("B", "2024-01-05", "2024-01-04", "b-no-localtime", local_time=None), False, 12, 6, 0),
    ("2024-01-05", flat_rows("B", "2024-01-06", "2024-01-05", "b6"), True, 12, 6, 2),
    ("2024-01-06", flat_rows("B", "2024-01-07", "2024-01-06", "b7"), False, 16, 8, 0),
    ("2024-01-07", flat_rows("A", "2024-01-01", "2024-01-07", "a-late"), False, 18, 6, 0),
    ("2024-01-08", flat_rows("A", "2024-01-09", "2024-01-08", "a-bad")[:1] + flat_rows("A", "2024-01-09", "2024-01-08", "a-bad", temp="abc")[1:], False, 18, 6, 2),
    ("2024-01-09", flat_rows("B", "2024-01-10", "2024-01-09", "b10"), False, 18, 6, 4),
]


def test_daily_loads(spark, tmp_path, monkeypatch):
    flat = AppendTable(spark, str(tmp_path / "flat"), spec.FLAT_SCHEMA)
    history = HistoryTable(spark, str(tmp_path / "history"))
    checkpoint = str(tmp_path / "checkpoint")
    real_apply = HistoryTable.apply
    for i, (day, rows, fail, total, current, parked) in enumerate(STEPS, start=1):
        flat.append(spark.createDataFrame(rows, spec.FLAT_SCHEMA), source=f"load{i}")
        if fail:
            def broken(self, work, source=None):
                raise OSError("disk full (injected)")
            monkeypatch.setattr(HistoryTable, "apply", broken)
        stage = stages.FlatToHistory(spark, flat, history, checkpoint)
        expect_failure = fail or parked > 0
        if expect_failure:
            with pytest.raises(stages.StageFailed):
                stage.run()
        else:
            stage.run()
        monkeypatch.setattr(HistoryTable, "apply", real_apply)
        out = history.read()
        assert (out.count(), scd2.current_versions(out).count(), history.queue().count()) == (total, current, parked), i
        if i == 5:
            assert stage.dropped == 2
        if i == 3:
            same_day = out.where("dw_first_effective_dt = dw_last_effective_dt").count()
            assert same_day == 2
            stages.FlatToHistory(spark, flat, history, checkpoint).run()
            assert history.read().count() == total
    late = scd2.current_versions(history.read()).where("region = 'A'").collect()
    assert {r["forecast_date"].isoformat() for r in late} == {"2024-01-01"}


def test_replayed_batch_changes_nothing(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"))
    rows = spark.createDataFrame(flat_rows("A", "2024-01-02", "2024-01-01", "a1"), spec.FLAT_SCHEMA)
    work = scd2.daily_batches(rows)
    assert history.apply(work, source="s0") is not None
    assert history.apply(work, source="s0") is None
    assert history.read().count() == 2


def catch_up_rows(spark):
    """Four load dates of two locations; the third holds an uncastable value."""
    rows = []
    for i, day in enumerate(["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"], start=1):
        temp = "abc" if day == "2024-01-03" else "1.5"
        rows += flat_rows("A", f"2024-01-1{i}", day, f"a{i}", temp=temp) + flat_rows("B", f"2024-01-1{i}", day, f"b{i}")
    return spark.createDataFrame(rows, spec.FLAT_SCHEMA)


def bag(df):
    return sorted(map(str, df.collect()))


def test_each_load_date_is_a_commit(spark, tmp_path):
    rows = catch_up_rows(spark)
    flat = AppendTable(spark, str(tmp_path / "flat"), spec.FLAT_SCHEMA)
    history = HistoryTable(spark, str(tmp_path / "history"))
    flat.append(rows, source="catch-up")
    with pytest.raises(stages.StageFailed, match="2024-01-03.*temp_c.*'abc'.*a3"):
        stages.FlatToHistory(spark, flat, history, str(tmp_path / "checkpoint")).run()
    assert [c.flags for c in history.log.commits()] == ["a", "a", "p"]
    expected, result = scd2.apply_batches(spark.createDataFrame([], spec.HISTORY_SCHEMA), scd2.daily_batches(rows))
    assert bag(history.read()) == bag(expected)
    assert bag(history.queue()) == bag(result.parked) and history.queue().count() == 8


def test_a_load_goes_on_after_its_last_commit(spark, tmp_path, monkeypatch):
    work = scd2.daily_batches(catch_up_rows(spark))
    whole, stopped = (HistoryTable(spark, str(tmp_path / name)) for name in ("whole", "stopped"))
    whole.apply(work, source="s0")
    commit = CommitLog.commit

    def stop_at_second(self, pending, staging, flags):
        if pending.seq == 2:
            raise OSError("connection lost (injected)")
        return commit(self, pending, staging, flags)

    monkeypatch.setattr(CommitLog, "commit", stop_at_second)
    with pytest.raises(OSError):
        stopped.apply(work, source="s0")
    monkeypatch.setattr(CommitLog, "commit", commit)
    assert stopped.read().count() == 4
    stopped.apply(work, source="s0")
    assert stopped.apply(work, source="s0") is None
    assert bag(stopped.read()) == bag(whole.read()) and bag(stopped.queue()) == bag(whole.queue())


def test_corrected_queue_loads(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"))
    history.apply(scd2.daily_batches(catch_up_rows(spark)), source="s0")
    found = conform.uncastable_values(history.queue())
    fixed = history.correct_queue(found.withColumn("value", F.lit("7.5"))).collect()
    assert [(str(r["load_date"]), r["filename"], r["column_name"], r["text"], r["value"]) for r in fixed] == [
        ("2024-01-03", "a3", "temp_c", "abc", "7.5")
    ]
    commits = len(history.log.commits())
    assert history.correct_queue().count() == 0 and len(history.log.commits()) == commits
    history.apply(scd2.daily_batches(history.queue()), source="s1")
    assert history.queue().count() == 0 and history.read().count() == 16
    assert history.read().where("dw_source_create_nm = 'a3' and temp_c = 7.5").count() == 2


def test_rollback_undoes_loads_and_keeps_the_queue(spark, tmp_path):
    rows = catch_up_rows(spark)
    history, first = (HistoryTable(spark, str(tmp_path / name)) for name in ("history", "first"))
    history.apply(scd2.daily_batches(rows))
    first.apply(scd2.daily_batches(rows.where("dw_createts < '2024-01-02'")))
    for _ in range(2):
        history.rollback(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc))
        assert bag(history.read()) == bag(first.read())
    assert history.queue().count() == 8
    # Later loads expire the reopened rows again.
    history.apply(scd2.daily_batches(rows.where("to_date(dw_createts) = '2024-01-02'")))
    assert scd2.current_versions(history.read()).count() == 4 and history.read().count() == 8


def test_writes_refuse_broken_rules(spark, tmp_path):
    from skyfold.operators import scd2 as ops

    bad = spark.createDataFrame([(None, "r")], "country string, region string").withColumn("forecast_date", F.lit(None))
    for c in spec.HISTORY_NOT_NULL[2:]:
        bad = bad.withColumn(c, F.lit(1))
    with pytest.raises(Exception, match="NOT NULL"):
        ops.enforce_history_constraints(bad).write.parquet(str(tmp_path / "h"))
    long_name = spark.createDataFrame([("x" * 2001,)], "filename string")
    with pytest.raises(Exception, match="longer than 2000"):
        ops.enforce_raw_constraints(long_name).collect()
    assert ops.enforce_raw_constraints(spark.createDataFrame([("x" * 2000,)], "filename string")).count() == 1


def test_queue_is_retried_without_new_input(spark, tmp_path, monkeypatch):
    flat = AppendTable(spark, str(tmp_path / "flat"), spec.FLAT_SCHEMA)
    history = HistoryTable(spark, str(tmp_path / "history"))
    checkpoint = str(tmp_path / "checkpoint")
    flat.append(spark.createDataFrame(flat_rows("A", "2024-01-02", "2024-01-01", "a1"), spec.FLAT_SCHEMA), source="d1")
    real_apply = HistoryTable.apply

    def broken(self, work, source=None):
        raise OSError("disk full (injected)")

    monkeypatch.setattr(HistoryTable, "apply", broken)
    with pytest.raises(stages.StageFailed):
        stages.FlatToHistory(spark, flat, history, checkpoint).run()
    monkeypatch.setattr(HistoryTable, "apply", real_apply)
    assert history.read().count() == 0 and history.queue().count() == 2
    stage = stages.FlatToHistory(spark, flat, history, checkpoint)
    stage.run()
    assert stage.batches == 1
    assert history.read().count() == 2 and history.queue().count() == 0
    assert {r["dw_first_effective_dt"].isoformat() for r in history.read().collect()} == {"2024-01-01"}
