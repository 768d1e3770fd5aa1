"""Queries whose result SQL can state exactly, checked against that SQL run in DuckDB."""

import pytest

from oracle import assert_same
from skyfold.plans import ingest, layers

CASES = {
    "current_forecast": (layers.current_forecast, layers.CURRENT_FORECAST_SQL),
    "require_not_null": (layers.require_not_null, layers.REQUIRE_NOT_NULL_SQL),
    "distinct_keys": (layers.distinct_keys, layers.DISTINCT_KEYS_SQL),
    "dropped_rows_report": (layers.dropped_rows_report, layers.DROPPED_ROWS_REPORT_SQL),
    "key_violations": (layers.key_violations, layers.KEY_VIOLATIONS_SQL),
    "version_timeline": (layers.version_timeline, layers.VERSION_TIMELINE_SQL),
    "history_as_of": (layers.history_as_of, layers.HISTORY_AS_OF_SQL),
    "check_constraints": (layers.check_constraints, layers.CHECK_CONSTRAINTS_SQL),
    "cast_decimal": (layers.cast_decimal, layers.CAST_DECIMAL_SQL),
    "uncastable_values": (layers.uncastable_values, layers.UNCASTABLE_VALUES_SQL),
    "conform_forecast": (layers.conform_forecast, layers.CONFORM_FORECAST_SQL),
    "sort_forecasts": (layers.sort_forecasts, layers.SORT_FORECASTS_SQL),
    "late_arrival_regressions": (layers.late_arrival_regressions, layers.LATE_ARRIVAL_REGRESSIONS_SQL),
    "match_incoming_keys": (layers.match_incoming_keys, layers.MATCH_INCOMING_KEYS_SQL),
    "scd2_expire": (layers.scd2_expire, layers.SCD2_EXPIRE_SQL),
    "union_retry": (layers.union_retry, layers.UNION_RETRY_SQL),
    "list_landing": (ingest.list_landing, ingest.LIST_LANDING_SQL),
    "overwritten_files": (ingest.overwritten_files, ingest.OVERWRITTEN_FILES_SQL),
    "plan_requests": (ingest.plan_requests, ingest.PLAN_REQUESTS_SQL),
    "load_summary": (layers.load_summary, layers.LOAD_SUMMARY_SQL),
    "fetch_coverage": (ingest.fetch_coverage, ingest.FETCH_COVERAGE_SQL),
    "retry_queue": (layers.retry_queue, layers.RETRY_QUEUE_SQL),
    "scd2_insert": (layers.scd2_insert, layers.SCD2_INSERT_SQL),
    "scd2_apply": (layers.scd2_apply, layers.SCD2_APPLY_SQL),
    "rollback_history": (layers.rollback_history, layers.ROLLBACK_HISTORY_SQL),
    "resolve_places": (ingest.resolve_places, ingest.RESOLVE_PLACES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    "name", ["conform_forecast", "scd2_expire", "sort_forecasts", "key_violations", "load_summary", "cast_decimal", "fetch_coverage", "scd2_apply", "rollback_history"]
)
def test_matches_sql_on_odd_rows(spark, name):
    from datafolder import data_root

    odd = str(data_root() / "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def test_retry_queue_with_failures(spark):
    """The largest tables hold uncastable values late in the span, so the queue is not empty there."""
    from datafolder import data_root

    big = str(data_root() / "sf0.1")
    df = layers.retry_queue(spark, big)
    assert df.count() > 0
    assert_same(df, big, layers.RETRY_QUEUE_SQL)
    report = layers.queue_report(spark, big)
    assert report.count() > 0
    assert_same(report, big, layers.QUEUE_REPORT_SQL)


PYTHON_NODES = ("EvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [layers.flatten_forecast, layers.conform_forecast, layers.cast_decimal, layers.flat_to_history,
     layers.current_forecast, layers.version_changes, layers.late_arrival_regressions, layers.load_summary,
     layers.document_row_counts, ingest.json_normalize, ingest.fetch_outcome, ingest.list_landing],
    ids=lambda f: f.__name__,
)
def test_core_jobs_stay_in_the_jvm(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan[:2000]
