"""Run-history, registry and staging queries against their reference SQL."""

import pytest

from cairn.plans import runs, runs_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("run_metrics_long", ["run_id", "kind", "name"]),
    ("best_run", ["experiment"]),
    ("best_trial_last_report", ["experiment"]),
    ("latest_run_with_param", ["experiment"]),
    ("improvement_gate", ["run_id"]),
    ("fold_summary", ["experiment", "trial_id"]),
    ("learning_curve_summary", ["experiment", "trial_id"]),
    ("successive_halving", ["experiment", "rung", "trial_id"]),
    ("experiment_summary", ["experiment"]),
    ("staged_top_k", ["id"]),
    ("checkpoint_metrics", ["id"]),
    ("experiment_finalize", ["experiment_name"]),
    ("champion_promotion", ["model_name"]),
    ("champion_resolution", ["request_id"]),
    ("champion_timeline", ["run_id"]),
    ("search_param_effect", ["experiment", "param", "metric"]),
    ("staged_checkpoint_orphans", ["checkpoint", "id"]),
]


def _check(spark, folder, con, name, key):
    df = getattr(runs, name)(spark, folder)
    cols = df.columns
    sql = getattr(runs_sql, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), cols, key)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, duck, name, key):
    _check(spark, tables_dir, duck, name, key)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, key):
    _check(spark, odd_dir, duck_odd, name, key)
