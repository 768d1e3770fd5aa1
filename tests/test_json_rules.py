"""The JSON text rules checked against a standard-library reading of the real RAW documents and bodies."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyfold import spec
from skyfold.plans import ingest, layers


def member_text(holder, name):
    if not isinstance(holder, dict) or name not in holder or holder[name] is None:
        return None
    v = holder[name]
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        s = format(v, "f")
        return s.rstrip("0").rstrip(".") if "." in s else s
    if isinstance(v, str):
        return v
    return ("json", json.dumps(v, sort_keys=True))


def comparable(v):
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True))
        except ValueError:
            return v
    return v


def raw_docs(data_dir):
    out = []
    for r in pq.read_table(Path(data_dir) / "raw_forecasts.parquet").to_pylist():
        try:
            doc = json.loads(r["src_json"], parse_float=Decimal)
        except ValueError:
            doc = None
        out.append((r["filename"], doc))
    return out


def days_of(doc):
    days = doc.get("forecast", {}).get("forecastday") if isinstance(doc, dict) and isinstance(doc.get("forecast"), dict) else None
    return days if isinstance(days, list) else None


def spark_bag(df, cols):
    return Counter(tuple(comparable(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from datafolder import data_root

    return str(data_root() / request.param)


def test_extract_location(spark, tables):
    want = Counter()
    for name, doc in raw_docs(tables):
        if isinstance(doc, dict) and "location" in doc:
            want[(name, *[member_text(doc["location"], m) for _, m in spec.LOCATION_FIELDS])] += 1
    got = spark_bag(layers.extract_location(spark, tables), ["filename"] + spec.LOCATION_COLUMNS)
    assert got == want


def test_extract_astro_and_hourly(spark, tables):
    astro, hourly = Counter(), Counter()
    for _, doc in raw_docs(tables):
        for i, day in enumerate(days_of(doc) or []):
            astro[(i, *[member_text(day.get("astro") if isinstance(day, dict) else None, f) for f in spec.ASTRO_FIELDS])] += 1
            hours = day.get("hour") if isinstance(day, dict) else None
            for j, h in enumerate(hours if isinstance(hours, list) else []):
                hourly[(i, j, *[member_text(h, f) for f in spec.HOUR_FIELDS])] += 1
    assert spark_bag(layers.extract_astro(spark, tables), ["day_index"] + spec.ASTRO_FIELDS) == astro
    assert spark_bag(layers.extract_hourly(spark, tables), ["day_index", "hour_index"] + spec.HOUR_FIELDS) == hourly


def test_document_row_counts(spark, tables):
    want = Counter()
    for name, doc in raw_docs(tables):
        located = isinstance(doc, dict) and "location" in doc
        days = days_of(doc)
        n_days = len(days) if days is not None else 0
        hours = [h for d in (days or []) if isinstance(d, dict) and isinstance(d.get("hour"), list) for h in d["hour"]]
        flat_rows = max(n_days, 1) * max(len(hours), 1) if located else 0
        loc = doc.get("location") if located else None
        loc_ok = all(member_text(loc, m) is not None for m in ("country", "region", "localtime"))
        timed = sum(1 for h in hours if member_text(h, "time") is not None)
        kept = max(n_days, 1) * timed if located and loc_ok else 0
        want[(name, located, n_days, len(hours), flat_rows, kept)] += 1
    got = spark_bag(layers.document_row_counts(spark, tables),
                    ["filename", "has_location", "days", "hours", "flat_rows", "kept_rows"])
    assert got == want


def as_value(text):
    """A JSON text as a Python value with exact numbers, so 25 and 25.0 compare equal."""
    return json.loads(text, parse_float=Decimal, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def single_value(body):
    try:
        return True, as_value(body)
    except ValueError:
        return False, None


def test_json_normalize(spark, tables):
    want = {}
    for r in pq.read_table(Path(tables) / "api_responses.parquet").to_pylist():
        if r["body"] is not None:
            want[r["response_id"]] = single_value(r["body"])
    got = {
        r["response_id"]: (r["valid"], as_value(r["normalized"]) if r["normalized"] else None)
        for r in ingest.json_normalize(spark, tables).collect()
    }
    assert got == want


def test_normalized_bodies_are_one_line(spark, tables):
    rows = ingest.json_normalize(spark, tables).where("valid").collect()
    assert rows and all("\n" not in r["normalized"] for r in rows)
