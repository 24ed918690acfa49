"""Weather queries against their reference SQL, on the regular and the odd table sets."""

import pytest

from cairn.plans import weather, weather_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("weather_fetch_status", ["poll_id", "station"]),
    ("weather_pages_flatten", ["station", "time"]),
    ("weather_high_water_mark", ["station"]),
    ("weather_backfill_plan", ["station", "req_date"]),
    ("weather_new_rows", ["station", "time"]),
    ("weather_history_clean", ["station", "time"]),
    ("weather_duplicate_conflicts", ["station", "time"]),
    ("station_daily_summary", ["station", "day"]),
    ("weather_profile", ["station", "feature"]),
    ("weather_constraint_infer", ["station", "feature"]),
    ("weather_constraint_check", ["station", "feature", "anomaly"]),
    ("weather_drift_gate", ["station", "feature"]),
    ("weather_station_gaps", ["station", "gap_start"]),
    ("weather_history_repair", ["station", "time"]),
    ("forecast_run_history", ["run_id"]),
    ("weather_hourly_fill", ["station", "time"]),
    ("forecast_windows", ["station", "start_time"]),
    ("forecast_windows_one_step", ["station", "start_time"]),
    ("forecast_split", ["station", "start_time"]),
    ("persistence_forecast_mae", ["station"]),
]


def _check(spark, folder, con, name, key):
    df = getattr(weather, name)(spark, folder)
    cols = df.columns
    sql = getattr(weather_sql, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), cols, key, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, duck, name, key):
    _check(spark, tables_dir, duck, name, key)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, key):
    _check(spark, odd_dir, duck_odd, name, key)
