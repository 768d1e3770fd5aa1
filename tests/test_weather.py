"""Daily weather, forecast accuracy and the inventory of document fields."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from datafolder import data_root
from oracle import assert_same, duck_rows
from skyfold.operators import nearest, nested, weather
from skyfold.plans import ingest, layers
from skyfold.sources import fetch


def test_daily_weather(spark, data_dir):
    history = spark.read.parquet(f"{data_dir}/forecast_history.parquet")
    assert_same(weather.daily_weather(history), data_dir, weather.DAILY_WEATHER_SQL)
    # A repeated row changes nothing.
    assert_same(weather.daily_weather(history.union(history)), data_dir, weather.DAILY_WEATHER_SQL)


def test_most_frequent_wind_is_the_first_of_equals(spark):
    # Hours made up for the test.
    rows = [("X", "Y", "2024-01-01", h, "1", w) for h, w in enumerate(["S", "N", "S", "N", None])]
    history = spark.createDataFrame(rows, "country string, region string, forecast_date string, time int, dw_create_ts string, wind_dir string")
    for c in ("temp_c", "gust_kph", "precip_mm", "will_it_rain"):
        history = history.withColumn(c, F.lit(None).cast("decimal(12,2)"))
    row = weather.daily_weather(history).first()
    assert (row["wind_dir"], row["hours"], row["rain_hours"], row["precip_mm"]) == ("N", 5, 0, None)


def plain_accuracy(texts):
    """Every forecast against every observation, one by one."""
    number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
    seen, said = set(), set()
    for d in map(json.loads, texts):
        if not isinstance(d, dict) or not isinstance(d.get("location"), dict):
            continue
        place = d["location"].get("country"), d["location"].get("region")
        if not all(isinstance(p, str) for p in place):
            continue
        now = d.get("current") or {}
        if number(now.get("last_updated_epoch")) and number(now.get("temp_c")):
            seen.add((place, now["last_updated_epoch"], now["temp_c"]))
        for day in (d.get("forecast") or {}).get("forecastday") or []:
            for h in day.get("hour") or []:
                values = d["location"].get("localtime_epoch"), h.get("time_epoch"), h.get("temp_c")
                if all(map(number, values)):
                    said.add((place, *values))
    errors = defaultdict(list)
    for place, issued, start, forecast in said:
        for where, at, observed in seen:
            if where == place and start <= at < start + 3600 and at > issued:
                errors[(at - issued) // 3600].append(forecast - observed)
    return errors


def test_forecast_accuracy(spark, data_dir):
    texts = [r[0] for r in duck_rows(data_dir, "select src_json from raw_forecasts")[1]]
    # A made-up place whose hours start at half past.
    at = 1_700_000_000 // 3600 * 3600
    hours = [{"time_epoch": at + 1800 + 3600 * i, "temp_c": 10 + i} for i in range(4)]
    place = {"country": "X", "region": "Y"}
    texts += 2 * [json.dumps({"location": {**place, "localtime_epoch": at}, "forecast": {"forecastday": [{"hour": hours}]}})]
    texts += [json.dumps({"location": place, "current": {"last_updated_epoch": at + s, "temp_c": 11.5}}) for s in (1800, 5399, 5400, 9000)]
    expected = plain_accuracy(texts)
    got = weather.forecast_accuracy(spark.createDataFrame([(t,) for t in texts], "src_json string")).collect()
    assert {r["lead_hours"]: r["pairs"] for r in got} == {lead: len(e) for lead, e in expected.items()}
    for r in got:
        errors = expected[r["lead_hours"]]
        assert r["mae"] == pytest.approx(sum(map(abs, errors)) / len(errors))
        assert r["rmse"] == pytest.approx((sum(e * e for e in errors) / len(errors)) ** 0.5)
        assert (r["too_warm"], r["too_cold"]) == (sum(e > 0 for e in errors), sum(e < 0 for e in errors))


def test_document_schema(spark):
    texts = ['{"location": {"lat": 1e999, "lat": "1"}, "a.b": [[], [true, null]]}', " 7 ", "7 8", "", None, '{"location": {}}']
    raw = spark.createDataFrame([(t,) for t in texts], "src_json string").withColumn("created_ts", F.lit("2024-01-01").cast("timestamp"))
    got = {(r["path"], r["type"]): (r["documents"], r["used"]) for r in nested.document_schema(raw).collect()}
    assert got == {
        ("$", "object"): (2, False), ("$", "number"): (1, False), ("$.location", "object"): (2, False),
        ("$.location.lat", "number"): (1, True), ("$.location.lat", "string"): (1, True), ("$.a.b", "array"): (1, False),
        ("$.a.b[]", "array"): (1, False), ("$.a.b[][]", "boolean"): (1, False), ("$.a.b[][]", "null"): (1, False),
    }
    assert len(nested.USED_PATHS) == 47


def test_resolve_places(spark, data_dir):
    # Registrations made up for the test.
    rows = [(1, "Oslo", 1.0, "2024-01-02"), (2, " oSLO\n", 1.0, "2024-01-01"), (3, "Oslo", 2.0, "2024-01-01"), (4, "Øslo", 1.0, "2024-01-01")]
    rows += [(5, "STRASSE", 3.0, "2024-01-01"), (6, "straße\u00a0", 3.0, "2024-01-01")]
    places = spark.createDataFrame(rows, "place_id long, q string, lat double, added_ts string").withColumn("lon", F.lit(1.0))
    got = sorted(map(tuple, fetch.resolve_places(places).collect()))
    assert got == [(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 1), (5, 5, 2), (6, 5, 2)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_spells_units_and_nearest_sites_equal_sql(spark, size):
    folder = str(data_root() / size)
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    assert_same(weather.rain_spells(table("forecast_history")), folder, weather.RAIN_SPELLS_SQL)
    assert_same(weather.unit_mismatches(table("flat_forecasts")), folder, weather.UNIT_MISMATCHES_SQL)
    assert_same(nearest.nearest_forecast(table("places"), table("forecast_history")), folder, nearest.NEAREST_FORECAST_SQL)


def test_nearest_site_across_the_date_line_and_the_pole(spark):
    # Sites and places made up for the test.
    sites = [("A", 0.0, 179.9), ("B", 0.0, -170.0), ("C", 89.9, 10.0), ("D", 0.0, 179.9), ("E", 95.0, 0.0)]
    history = spark.createDataFrame(sites, "country string, latitude double, longitude double").selectExpr(
        "country", "'r' region", "cast(latitude as decimal(12,2)) latitude", "cast(longitude as decimal(12,2)) longitude",
        "date '2026-01-01' forecast_date", "cast(1 as decimal(12,2)) temp_c", "date '9999-12-31' dw_last_effective_dt", "true dw_current_version_ind",
    )
    places = [(1, 0.0, -179.9), (2, 89.9, -170.0), (3, -60.0, 0.0), (4, 91.0, 0.0), (5, float("nan"), 0.0), (6, None, 1.0)]
    table = spark.createDataFrame(places, "place_id long, lat double, lon double")
    found = {r.place_id: (r.country, r.distance_km) for r in nearest.nearest_forecast(table, history).collect()}
    assert found[1] == ("A", 22.239) and found[2] == ("C", 22.239)
    assert found[3][0] == "B"
    assert found[4] == found[5] == found[6] == (None, None)
    empty = nearest.nearest_forecast(table, history.limit(0)).collect()
    assert len(empty) == 6 and all(r.country is None for r in empty)


def test_correction_lowers_the_error_of_later_forecasts(spark):
    rows = layers.correct_temperatures(spark, str(data_root() / "sf0.1")).collect()
    error = lambda c: sum(abs(r[c] - r.observed_c) for r in rows)
    assert len(rows) > 50 and error("corrected_c") < 0.8 * error("forecast_c")
    assert min(r.issued_ts for r in rows).isoformat() >= "2026-03-01"


def test_nothing_learned_changes_nothing(spark):
    pairs = spark.createDataFrame([(5.0, 4.0, 7.0)], "forecast double, level double, observed double")
    learned = weather.learn_correction(pairs.limit(0)).first()
    assert pairs.select(weather.corrected_temperature(learned)).first()[0] == 5.0
