"""Typing rules: decimals, hour text and instants in a zone."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyfold.functions import casts
from skyfold.functions import jsontext as J


@pytest.mark.parametrize(
    "text,value",
    [
        ("1.005", Decimal("1.01")), ("-1.005", Decimal("-1.01")), ("2.675", Decimal("2.68")),
        ("1e2", Decimal("100.00")), ("  7  ", Decimal("7.00")), ("", None), ("abc", None),
        ("true", None), ("NaN", None), ("9999999999.995", None), ("9999999999.994", Decimal("9999999999.99")),
        ("\t7\r\n", Decimal("7.00")), ("+.5", Decimal("0.50")), ("١٢", None), ("７", None), ("\u00a07", None), ("1_000", None), ("1 2", None),
    ],
)
def test_decimal(spark, text, value):
    row = spark.range(1).select(
        casts.to_decimal(F.lit(text)).alias("v"), casts.decimal_uncastable(F.lit(text)).alias("bad")
    ).first()
    assert row["v"] == value
    assert row["bad"] is (value is None)


@pytest.mark.parametrize(
    "text,utc,la",
    [
        ("2023-04-02 23:00", dt.datetime(2023, 4, 2, 23, 0), dt.datetime(2023, 4, 3, 6, 0)),
        ("2023-04-01 9:05", dt.datetime(2023, 4, 1, 9, 5), dt.datetime(2023, 4, 1, 16, 5)),
        ("2023-04-02 00:00", dt.datetime(2023, 4, 2, 0, 0), dt.datetime(2023, 4, 2, 7, 0)),
        ("2023-03-12 02:30", dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 3, 12, 10, 30)),
        ("2023-11-05 01:30", dt.datetime(2023, 11, 5, 1, 30), dt.datetime(2023, 11, 5, 8, 30)),
        ("2023-02-30 01:00", None, None), ("2023-04-01 24:00", None, None), ("2023-04-01 9:5", None, None),
        ("2023-04-01T09:00", None, None), ("2023-04-01 09:00:00", None, None),
    ],
)
def test_wall_clock(spark, text, utc, la):
    row = spark.range(1).select(
        casts.wall_clock(F.lit(text)).alias("utc"),
        casts.wall_clock(F.lit(text), "America/Los_Angeles").alias("la"),
        casts.forecast_date(F.lit(text)).alias("d"),
    ).first()
    assert row["utc"] == utc
    assert row["la"] == la
    assert row["d"] == (utc.date() if utc else None)


@pytest.mark.parametrize(
    "body,valid",
    [
        ('{"a": 1}', True), ('  {"a": 1}\n', True), ("[1,2]", True), ('"x"', True), ("null", True),
        ('{"a": 1} junk', False), ('{"a": 1}]', False), ('{"a":1} {"b":2}', False), ('{"a": 1}, 5]', False),
        ("", False), ("<html></html>", False), ('{"a": ', False), ("1,2", False),
    ],
)
def test_single_json_value(spark, body, valid):
    row = spark.range(1).select(J.is_single_value(F.lit(body)).alias("v"), J.normalize(F.lit(body)).alias("n")).first()
    assert row["v"] is valid
    assert (row["n"] is not None) is valid


def test_time_casts_match_zoneinfo(spark):
    """Every distinct hour text of the odd tables, read with the standard library."""
    import re
    from zoneinfo import ZoneInfo

    from datafolder import data_root
    from skyfold.plans import layers

    la, utc = ZoneInfo("America/Los_Angeles"), dt.timezone.utc
    got = {r["time_text"]: r for r in layers.cast_forecast_time(spark, str(data_root() / "odd")).collect()}
    assert got
    for text, row in got.items():
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})", text)
        try:
            wall = dt.datetime(*(int(g) for g in m.groups())) if m else None
        except ValueError:
            wall = None
        assert row["valid"] is (wall is not None), text
        if wall is None:
            assert row["time_utc"] is None and row["time_la"] is None and row["forecast_date"] is None
            continue
        assert row["forecast_date"] == wall.date()
        assert row["time_utc"] == wall
        assert row["time_la"] == wall.replace(tzinfo=la).astimezone(utc).replace(tzinfo=None), text
