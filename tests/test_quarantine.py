"""Daily loads that set files with bad values aside, and documents that give no rows."""

import datetime as dt
import json

from docs import LOCATION, day, doc

from skyfold import spec
from skyfold.operators import nested
from skyfold.plans import ingest

FILES = "file_id long, path string, size_bytes long, modified_ts timestamp, content binary"


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def landed(spark, rows):
    files = [(i, f"landing/{name}", len(data), at(when), data.encode()) for i, (name, when, data) in enumerate(rows)]
    return spark.createDataFrame(files, FILES)


def bad_document():
    """A made-up document with one temperature that isn't a number, among good hours."""
    found = json.loads(doc([day("2026-01-02", 3)]))
    found["forecast"]["forecastday"][0]["hour"][1]["temp_c"] = "n/a"
    return json.dumps(found)


ROWS = [
    ("good.json", "2026-01-01 10:00", doc([day("2026-01-02", 2)]) + "\n" + doc([], location=...)),
    ("bad.json", "2026-01-01 11:00", doc([day("2026-01-02", 2)]) + "\n" + bad_document()),
    ("next.json", "2026-01-02 09:20", doc([day("2026-01-03", 1)])),
    ("elsewhere.json", "2026-01-01 12:00", doc([day("2026-01-02", 1)], location={**LOCATION, "region": "South"})),
    ("lost.json", "2026-01-01 10:00", doc([])),
    ("blank.json", "2026-01-01 10:00", " \n"),
    ("cut.json", "2026-01-01 10:00", '{"location": '),
    ("_part.json", "2026-01-01 10:00", "{}"),
]


def test_document_ids_do_not_depend_on_the_scan(spark, tmp_path):
    texts = [(f"f{i % 3}", f"[{i}]", None) for i in range(5000)]
    path = str(tmp_path / "raw")
    spark.createDataFrame(texts, spec.RAW_SCHEMA).repartition(4).write.option("parquet.block.size", 20_000).parquet(path)
    whole = {r.src_json: r.doc_id for r in nested.with_document_id(spark.read.parquet(path)).collect()}
    assert len(set(whole.values())) == len(whole) == 5000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        narrow = nested.with_document_id(spark.read.parquet(path).select("src_json").where("src_json like '%7%'")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert narrow and all(whole[r.src_json] == r.doc_id for r in narrow)
