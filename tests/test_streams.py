"""Change streams and the file-ingest stream across stops and restarts."""

import datetime as dt
import gzip
import json
import os

import pytest

from skyfold import spec
from skyfold.sources.store import AppendTable
from skyfold.streaming import stages

T0 = dt.datetime(2024, 1, 1, 9, 0)


def test_change_stream_exactly_once(spark, tmp_path):
    layer = AppendTable(spark, str(tmp_path / "raw"), spec.RAW_SCHEMA)
    sink, consumer = str(tmp_path / "changes"), str(tmp_path / "consumer")
    batches = [[("a.json", "{}", T0), ("a.json", "{}", T0)], [("b.json", "[]", T0)], []]
    total = 0
    for i, rows in enumerate(batches):
        if rows:
            layer.append(spark.createDataFrame(rows, spec.RAW_SCHEMA), source=f"w{i}")
        total += len(rows)
        stages.change_stream(spark, layer.stream_path(), spec.RAW_SCHEMA, sink, consumer)
        out = spark.read.parquet(sink)
        assert out.count() == total
    assert {r["action"] for r in out.collect()} == {"INSERT"}


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_ingest_stream_loads_each_path_once(spark, tmp_path):
    landing_root = str(tmp_path / "landing")
    raw = AppendTable(spark, str(tmp_path / "raw"), spec.RAW_LOADED_SCHEMA)
    rejected = AppendTable(spark, str(tmp_path / "rejected"), spec.REJECTED_SCHEMA)
    checkpoint = str(tmp_path / "checkpoint")
    # Made-up landed files, one of them cut off on purpose.
    doc = json.dumps({"location": {"country": "X"}})
    _write(landing_root, "2026/01/01/a.json", (doc + "\n" + doc).encode())
    _write(landing_root, "2026/01/01/b.json.gz", gzip.compress(doc.encode()))
    _write(landing_root, "2026/01/01/bad.json", (doc + "\n{cut").encode())
    _write(landing_root, "2026/01/01/_inflight.json", doc.encode())
    stages.ingest_files_stream(spark, landing_root, raw, rejected, checkpoint, clock=lambda: T0)
    assert sorted((r["filename"], r["doc_index"]) for r in raw.read().collect()) == [
        ("2026/01/01/a.json", 1), ("2026/01/01/a.json", 2), ("2026/01/01/b.json.gz", 1)
    ]
    assert [r["filename"] for r in rejected.read().collect()] == ["2026/01/01/bad.json"]
    _write(landing_root, "2026/01/01/a.json", doc.encode())
    _write(landing_root, "2026/01/02/c.json", doc.encode())
    stages.ingest_files_stream(spark, landing_root, raw, rejected, checkpoint, clock=lambda: T0)
    names = [r["filename"] for r in raw.read().collect()]
    assert names.count("2026/01/01/a.json") == 2 and names.count("2026/01/02/c.json") == 1
    stages.ingest_files_stream(spark, landing_root, raw, rejected, checkpoint, clock=lambda: T0)
    assert raw.read().count() == 4


def test_raw_to_flat_parks_and_merges(spark, tmp_path, monkeypatch):
    raw = AppendTable(spark, str(tmp_path / "raw"), spec.RAW_SCHEMA)
    flat = AppendTable(spark, str(tmp_path / "flat"), spec.FLAT_SCHEMA)
    checkpoint = str(tmp_path / "checkpoint")
    doc = json.dumps({"location": {"country": "X", "region": "Y"},
                      "forecast": {"forecastday": [{"hour": [{"time": "2024-01-02 00:00"}]}]}})
    raw.append(spark.createDataFrame([("a.json", doc, T0)], spec.RAW_SCHEMA), source="w1")
    original = stages.RawToFlat.transform

    def broken(self, work, ts):
        raise OSError("write failed (injected)")

    monkeypatch.setattr(stages.RawToFlat, "transform", broken)
    with pytest.raises(stages.StageFailed):
        stages.RawToFlat(spark, raw, flat, checkpoint, clock=lambda: T0).run()
    assert flat.read().count() == 0 and flat.queue(spec.RAW_SCHEMA).count() == 1
    monkeypatch.setattr(stages.RawToFlat, "transform", original)
    stages.RawToFlat(spark, raw, flat, checkpoint, clock=lambda: T0).run()
    assert flat.read().count() == 1 and flat.queue(spec.RAW_SCHEMA).count() == 0
    raw.append(spark.createDataFrame([("b.json", doc, T0)], spec.RAW_SCHEMA), source="w2")
    stages.RawToFlat(spark, raw, flat, checkpoint, clock=lambda: T0).run()
    assert sorted(r["filename"] for r in flat.read().collect()) == ["a.json", "b.json"]
