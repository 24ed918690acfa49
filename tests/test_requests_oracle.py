"""Request validation queries against their reference SQL, plus hand-made payloads."""

import pytest
from cairn.plans import requests, requests_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("request_validation", ["request_id"]),
    ("request_error_summary", ["endpoint", "day", "outcome"]),
    ("digit_request_parse", ["request_id"]),
    ("request_latency_by_model", ["model_name", "day"]),
    ("model_cache_plan", ["model_name", "hold_seconds"]),
    ("serving_skew", ["endpoint", "feature", "month"]),
]


def _check(spark, folder, con, name, key):
    df = getattr(requests, name)(spark, folder)
    cols = df.columns
    sql = getattr(requests_sql, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), cols, key)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, duck, name, key):
    _check(spark, tables_dir, duck, name, key)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, key):
    _check(spark, odd_dir, duck_odd, name, key)
