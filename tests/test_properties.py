"""Properties on generated inputs: the set-based replay against one-batch-at-a-time loading,
and the one-pass flatten against the branch-and-join form."""

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import _norm
from skyfold import spec
from skyfold.operators import nested, scd2

LOCATIONS = [("C", "A"), ("C", "B"), ("C", "b"), ("D", "A")]


def flat_row(loc, day, hour, temp, name, load_day):
    row = {c: None for c in spec.FLAT_COLUMNS}
    row.update(filename=name, source="Weather API", country=loc[0], region=loc[1], local_time="x",
               time=f"2024-02-{day:02d} {hour}:00", temp_c=temp, dw_createts=dt.datetime(2024, 1, load_day, 3))
    return tuple(row[c] for c in spec.FLAT_COLUMNS)


batch_rows = st.lists(
    st.tuples(st.sampled_from(LOCATIONS), st.integers(1, 3), st.integers(0, 23),
              st.sampled_from(["1.5", "2", " 3 ", None, "abc"]), st.sampled_from(["f1", "f2"])),
    max_size=4,
)


def one_at_a_time(spark, history, batches):
    """The plain definition: for each batch in order, fail as a whole on an uncastable kept value
    (parking it into the next batch), else expire the current rows of its locations, then add its rows."""
    queue = []
    for load_day, rows in batches:
        work = rows + queue
        df = spark.createDataFrame(work, spec.FLAT_SCHEMA) if work else spark.createDataFrame([], spec.FLAT_SCHEMA)
        tagged = scd2.single_batch(df, dt.datetime(2024, 1, load_day, 9, 20), dt.date(2024, 1, load_day), seq=load_day)
        if scd2.first_failing_batch(tagged) is not None:
            queue = work
            continue
        queue = []
        kept = tagged.where(scd2.conform.kept(tagged))
        keys = kept.select("country", "region")
        clock = F.lit(dt.datetime(2024, 1, load_day, 9, 20)).cast("timestamp")
        history = scd2.expire(history, keys, clock, F.lit(dt.date(2024, 1, load_day))).unionByName(
            kept.select(*scd2.conform.typed_columns(), *scd2.conform.stamp_columns(F.col(scd2.CLOCK), F.col(scd2.DAY)))
        )
        history = spark.createDataFrame(history.collect(), spec.HISTORY_SCHEMA)
    return history, queue


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(batch_rows, min_size=1, max_size=4))
def test_replay_equals_loading_one_batch_at_a_time(spark, batches):
    tagged = []
    rows_by_day = []
    for i, rows in enumerate(batches, start=1):
        day_rows = [flat_row(loc, d, h, t, n, i) for loc, d, h, t, n in rows]
        rows_by_day.append((i, day_rows))
        tagged += day_rows
    empty = spark.createDataFrame([], spec.HISTORY_SCHEMA)
    flat = spark.createDataFrame(tagged, spec.FLAT_SCHEMA) if tagged else spark.createDataFrame([], spec.FLAT_SCHEMA)
    work = scd2.daily_batches(flat, "09:20")
    replayed, result = scd2.apply_batches(empty, work)
    expected, queue = one_at_a_time(spark, empty, [(d, r) for d, r in rows_by_day if r])
    bag = lambda df: Counter(tuple(_norm(v) for v in r) for r in df.select(*spec.HISTORY_COLUMNS).collect())
    assert bag(replayed) == bag(expected)
    assert Counter(map(tuple, result.parked.collect())) == Counter(queue)


hours = st.lists(st.fixed_dictionaries({"time": st.sampled_from(["2024-01-01 1:00", None]),
                                        "temp_c": st.sampled_from([1.5, 25.0, "x", None])}), max_size=3)
days = st.lists(st.one_of(st.none(), st.fixed_dictionaries({}, optional={
    "astro": st.one_of(st.none(), st.fixed_dictionaries({"sunrise": st.sampled_from(["06:00", 7])})),
    "hour": st.one_of(st.none(), hours, st.just({"time": "x"})),
})), max_size=3)
documents = st.fixed_dictionaries({}, optional={
    "location": st.one_of(st.none(), st.fixed_dictionaries({"country": st.sampled_from(["X", ""]), "region": st.just("Y")})),
    "forecast": st.one_of(st.none(), st.fixed_dictionaries({}, optional={"forecastday": st.one_of(days, st.just({}))})),
    "current": st.just({"a": 1}),
})


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(documents, min_size=1, max_size=4))
def test_one_pass_flatten_equals_join_form(spark, docs):
    raw = spark.createDataFrame([(f"f{i}", json.dumps(d), None) for i, d in enumerate(docs)], spec.RAW_SCHEMA)
    one_pass = nested.flatten_forecast(raw, F.lit(None)).drop("dw_createts")
    joined = nested.flatten_by_joins(raw).select(*one_pass.columns)
    assert Counter(map(tuple, one_pass.collect())) == Counter(map(tuple, joined.collect()))
    profile = nested.document_profile(raw).collect()
    assert sum(r["flat_rows"] for r in profile) == one_pass.count()
