"""Files that come late, hold odd JSON or can't be read must not cost any other file its load."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions import casts
from skyfold.functions import jsontext as J
from skyfold.operators import nested
from skyfold.plans.ingest import IngestRun
from skyfold.sources.store import AppendTable
from skyfold.streaming import stages

CLOCK = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_old_files_are_streamed_in_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    raw = AppendTable(spark, f"{tmp_path}/raw", spec.RAW_LOADED_SCHEMA)
    rejected = AppendTable(spark, f"{tmp_path}/rejected", spec.REJECTED_SCHEMA)
    for name, days in (("new.json", 0), ("old.json", 30), ("older.json", 300)):
        (landing / name).write_text('{"a":1}')
        then = time.time() - days * 86400
        os.utime(landing / name, (then, then))
        stages.ingest_files_stream(spark, str(landing), raw, rejected, f"{tmp_path}/checkpoint", lambda: CLOCK)
    assert sorted(r.filename.rpartition("/")[2] for r in raw.read().collect()) == ["new.json", "old.json", "older.json"]


def test_reruns_are_idle_and_new_files_load_at_the_same_clock(spark, tmp_path):
    def landed(*files):
        rows = [(i, f"landing/2026/03/01/{name}", len(data), CLOCK, data) for i, (name, data) in enumerate(files)]
        return spark.createDataFrame(rows, "file_id long, path string, size_bytes long, modified_ts timestamp, content binary")

    job = IngestRun(spark, str(tmp_path))
    files = [("a.json", b'{"a":1}'), ("bad.json", b"{"), ("empty.json", b"")]
    assert job.run(landed(*files), CLOCK) is True
    assert job.run(landed(*files), CLOCK) is False
    assert (len(job.raw.log.commits()), len(job.rejected.log.commits()), job.rejected.read().count()) == (1, 1, 1)
    assert job.run(landed(*files, ("b.json", b"[2]")), CLOCK) is True
    assert sorted(r.src_json for r in job.raw.read().collect()) == ["[2]", '{"a":1}']


def test_numbers_with_exponents_are_plain_text(spark):
    numbers = {"1e2": "100", "1.50e1": "15", "1e-7": "0.0000001", "-2.5E+3": "-2500", "12.34e1": "123.4", "0e5": "0", "1e400": "1" + "0" * 400}
    for number, text in numbers.items():
        doc = '{"location": {"name": "x 1e2, \\"3e4", "country": "1e2", "region": %s, "lat": 25.0}}' % number
        row = nested.flatten_forecast(spark.createDataFrame([("f", doc)], "filename string, src_json string"), F.lit(CLOCK)).first()
        assert (row.country, row.region, row.latitude) == ("1e2", text, "25")


def test_normalized_bodies_keep_their_numbers(spark):
    body = '{ "a" : 1e400,\n "b" : " \\" x " }'
    row = spark.createDataFrame([(body,)], "b string").select(J.normalize(F.col("b")).alias("n")).first()
    assert row.n == '{"a":1e400,"b":" \\" x "}' and json.loads(row.n)["b"] == ' " x '


def test_hour_text_ends_with_the_minute(spark):
    rows = spark.createDataFrame([("2026-01-01 10:00",), ("2026-01-01 10:00\n",)], "t string")
    assert [r.bad for r in rows.select(casts.time_uncastable(F.col("t")).alias("bad")).collect()] == [False, True]
