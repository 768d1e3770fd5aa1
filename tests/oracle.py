"""Comparing a Spark result with a SQL statement of it run in DuckDB over the same tables."""

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str) -> None:
    """The Spark DataFrame and the SQL result hold the same multiset of rows (by column name)."""
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    order = [d_cols.index(c) for c in s_cols]
    got = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    want = Counter(tuple(_norm(r[i]) for i in order) for r in d_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(s_rows)} vs {len(d_rows)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
