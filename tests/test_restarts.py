"""A crash after a batch is committed but before the stream's checkpoint advances: the
restarted stream replays the micro-batch, which must change nothing."""

import datetime as dt
import json

import pytest

from skyfold import spec
from skyfold.sources.store import AppendTable, HistoryTable
from skyfold.streaming import stages
from test_history_stage import flat_rows

T0 = dt.datetime(2024, 1, 1, 9, 0)


class Crash(RuntimeError):
    pass


def crash_after(monkeypatch, cls):
    original = cls._process

    def process_then_crash(self, new_rows, source):
        original(self, new_rows, source)
        monkeypatch.setattr(cls, "_process", original)
        raise Crash("stopped after the commit")

    monkeypatch.setattr(cls, "_process", process_then_crash)


def test_history_stage_replay_after_crash(spark, tmp_path, monkeypatch):
    flat = AppendTable(spark, str(tmp_path / "flat"), spec.FLAT_SCHEMA)
    history = HistoryTable(spark, str(tmp_path / "history"))
    checkpoint = str(tmp_path / "checkpoint")
    flat.append(spark.createDataFrame(flat_rows("A", "2024-01-02", "2024-01-01", "a1"), spec.FLAT_SCHEMA), source="d1")
    crash_after(monkeypatch, stages.FlatToHistory)
    with pytest.raises(Exception, match="stopped after the commit"):
        stages.FlatToHistory(spark, flat, history, checkpoint).run()
    assert history.read().count() == 2
    stages.FlatToHistory(spark, flat, history, checkpoint).run()
    assert history.read().count() == 2 and len(history.log.commits()) == 1
    flat.append(spark.createDataFrame(flat_rows("A", "2024-01-03", "2024-01-02", "a2"), spec.FLAT_SCHEMA), source="d2")
    stages.FlatToHistory(spark, flat, history, checkpoint).run()
    assert history.read().count() == 4 and history.read().where("dw_current_version_ind").count() == 2


def test_raw_to_flat_replay_after_crash(spark, tmp_path, monkeypatch):
    raw = AppendTable(spark, str(tmp_path / "raw"), spec.RAW_SCHEMA)
    flat = AppendTable(spark, str(tmp_path / "flat"), spec.FLAT_SCHEMA)
    checkpoint = str(tmp_path / "checkpoint")
    # A made-up forecast document.
    doc = json.dumps({"location": {"country": "X", "region": "Y"},
                      "forecast": {"forecastday": [{"hour": [{"time": "2024-01-02 00:00"}, {"time": "2024-01-02 01:00"}]}]}})
    raw.append(spark.createDataFrame([("a.json", doc, T0)], spec.RAW_SCHEMA), source="w1")
    crash_after(monkeypatch, stages.RawToFlat)
    with pytest.raises(Exception, match="stopped after the commit"):
        stages.RawToFlat(spark, raw, flat, checkpoint, clock=lambda: T0).run()
    assert flat.read().count() == 2
    stages.RawToFlat(spark, raw, flat, checkpoint, clock=lambda: T0).run()
    assert flat.read().count() == 2
