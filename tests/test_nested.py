"""Flattening documents into FLAT rows, and the branch operators that cross-check it."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docs import SHAPES, day, doc
from skyfold import spec
from skyfold.operators import conform, nested

CLOCK = dt.datetime(2024, 1, 1, 9, 20)


def raw_of(spark, texts):
    rows = [(f"f{i}.json", t, CLOCK) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, spec.RAW_SCHEMA)


@pytest.mark.parametrize("name,text,flat_rows,kept_rows", SHAPES, ids=[s[0] for s in SHAPES])
def test_document_shapes(spark, name, text, flat_rows, kept_rows):
    raw = raw_of(spark, [text])
    flat = nested.flatten_forecast(raw, F.lit(CLOCK))
    assert flat.count() == flat_rows
    assert conform.require_not_null(flat).count() == kept_rows
    profile = nested.document_profile(raw).first()
    assert profile["flat_rows"] == flat_rows
    assert profile["kept_rows"] == kept_rows


def test_join_form_equals_one_pass(spark):
    raw = raw_of(spark, [s[1] for s in SHAPES] + [SHAPES[1][1]])
    one_pass = nested.flatten_forecast(raw, F.lit(CLOCK)).drop("dw_createts")
    joined = nested.flatten_by_joins(raw).drop("doc_id")
    assert Counter(map(tuple, one_pass.collect())) == Counter(map(tuple, joined.select(*one_pass.columns).collect()))


def test_member_text_rules(spark):
    text = json.dumps({
        "location": {"country": " Padded ", "region": "", "lat": 25.0, "lon": {"a": [1, 2]}, "localtime": None,
                     "Tz_id": "wrong case", "localtime_epoch": True},
        "forecast": {"forecastday": [day("2024-01-02", 1)]},
    })
    row = nested.flatten_forecast(raw_of(spark, [text]), F.lit(CLOCK)).first()
    assert row["country"] == " Padded "
    assert row["region"] == ""
    assert row["latitude"] == "25"
    assert json.loads(row["longitude"]) == {"a": [1, 2]}
    assert row["local_time"] is None
    assert row["timezone_id"] is None
    assert row["localtime_epoch"] == "true"
    assert row["temp_c"] == "10.5"
    assert row["moon_illumination"] == "50"
    assert row["source"] == "Weather API"


def test_one_pass_flatten_has_no_shuffle(spark):
    raw = raw_of(spark, [SHAPES[0][1]])
    plan = nested.flatten_forecast(raw, F.lit(CLOCK))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_flatten_object_skips_current_only(spark):
    text = json.dumps({"location": {"country": "X"}, "current": {}, "Current": 1, "forecast": None})
    rows = nested.flatten_object(raw_of(spark, [text, "[1, 2]", "7"])).collect()
    assert sorted(r["member"] for r in rows) == ["Current", "forecast", "location"]
    assert {r["member"]: r["value"] for r in rows}["forecast"] == "null"


def test_flatten_array_levels(spark):
    text = doc([day("2024-01-02", 3), day("2024-01-03", None), day("2024-01-04", 0)])
    rows = nested.flatten_array(raw_of(spark, [text])).collect()
    levels = Counter(r["level"] for r in rows)
    assert levels == {"day": 3, "hour": 3}
    assert sorted((r["day_index"], r["hour_index"]) for r in rows if r["level"] == "hour") == [(0, 0), (0, 1), (0, 2)]


def test_document_ids_are_distinct_for_repeated_rows(spark):
    text = SHAPES[0][1]
    ids = nested.with_document_id(raw_of(spark, [text, text, text])).select("doc_id").collect()
    assert len({r[0] for r in ids}) == 3


def test_union_tagged_two_rows_per_day(spark):
    text = doc([day("2024-01-02", 1), day("2024-01-03", None, astro=False)])
    rows = nested.union_tagged(raw_of(spark, [text])).collect()
    by = {(r["day_index"], r["tag"]): r["data"] for r in rows}
    assert len(rows) == 4
    assert by[(1, "astro")] is None and by[(1, "hourly")] is None
    assert json.loads(by[(0, "astro")])["sunrise"] == "06:00 AM"
