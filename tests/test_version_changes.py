"""The version change report against a plain Python comparison of HISTORY rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from skyfold import spec
from skyfold.plans import layers


def test_version_changes_match_python(spark, data_dir):
    history = spark.read.parquet(f"{data_dir}/forecast_history.parquet")
    rows = [r.asDict() for r in history.collect()]
    attrs = spec.HISTORY_ATTRIBUTES + ["forecast_date"]
    sets = defaultdict(set)
    loads = defaultdict(set)
    for r in rows:
        if r["dw_create_ts"] is None:
            continue
        sets[(r["country"], r["region"], r["dw_create_ts"], r["time"])].add(tuple(r[c] for c in attrs))
        loads[(r["country"], r["region"])].add(r["dw_create_ts"])
    want = {}
    for (country, region), stamps in loads.items():
        ordered = sorted(stamps)
        for prev, load in zip(ordered, ordered[1:]):
            new = {k[3]: v for k, v in sets.items() if k[:3] == (country, region, load)}
            old = {k[3]: v for k, v in sets.items() if k[:3] == (country, region, prev)}
            want[(country, region, load)] = [
                len(new),
                sum(1 for t in new if t in old and new[t] != old[t]),
                sum(1 for t in new if t not in old),
                sum(1 for t in old if t not in new),
            ]
    got = {
        (r["country"], r["region"], r["dw_create_ts"]): [r["hours"], r["hours_changed"], r["hours_added"], r["hours_removed"]]
        for r in layers.version_changes(spark, data_dir).collect()
    }
    assert got == want
    assert got


def test_reforecast_of_the_same_hours(spark):
    import datetime as dt

    def row(load_hour, hour, temp):
        r = {c: None for c in spec.HISTORY_COLUMNS}
        r.update(country="C", region="R", forecast_date=dt.date(2024, 1, 2), time=dt.datetime(2024, 1, 2, hour),
                 temp_c=temp, dw_create_ts=dt.datetime(2024, 1, 1, load_hour))
        return tuple(r[c] for c in spec.HISTORY_COLUMNS)

    from decimal import Decimal

    rows = [row(1, 0, Decimal("1.00")), row(1, 1, Decimal("2.00")), row(1, 1, Decimal("2.00")),
            row(2, 0, Decimal("1.00")), row(2, 1, Decimal("3.00")), row(2, 2, Decimal("4.00"))]
    from skyfold.operators import scd2

    out = scd2.version_changes(spark.createDataFrame(rows, spec.HISTORY_SCHEMA)).collect()
    assert [(r["hours"], r["hours_changed"], r["hours_added"], r["hours_removed"]) for r in out] == [(3, 1, 1, 0)]
    assert F is not None
