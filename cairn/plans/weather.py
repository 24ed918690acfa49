"""Weather queries over a folder of tables.

Each function takes a Spark session and the folder holding the Parquet tables
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import history, profiling, timeseries, weather
from cairn.sources import io
from cairn.sources.tables import fresh_dir, read_table

FEATURES = weather.FEATURES
STATION = ["station"]

# Wall-clock time the backfill plan is made at, by default.
DEFAULT_NOW = dt.datetime(2025, 1, 8, 6, 0)

# Forecast shape: 72 input hours, 24 predicted hours, split 6:3:1.
WINDOW = 72
HORIZON = 24
SPLIT_RATIOS = (6, 3, 1)


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_pages")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_obs")


def weather_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages fetched, usable pages and items per poll and station, and where each run stopped."""
    return weather.fetch_status(pages(spark, tables_dir))


def weather_pages_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly rows from usable pages, one per station and hour."""
    return weather.flatten_pages(pages(spark, tables_dir))


def weather_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest and newest stored hour per station: the progress marker of ingest."""
    return weather.high_water_mark(observations(spark, tables_dir))


def weather_backfill_plan(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Requests each station still needs, one per day up to yesterday."""
    return weather.backfill_plan(observations(spark, tables_dir), now)


def weather_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched hourly row labelled new, stored or late against history."""
    flat = weather.flatten_pages(pages(spark, tables_dir))
    return weather.label_new_rows(flat, observations(spark, tables_dir))


def new_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched rows past each station's mark: the batch an ingest would append."""
    return weather_new_rows(spark, tables_dir).where(F.col("status") == "new")


def weather_history_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical row per station and hour; the latest load wins."""
    return weather.clean_history(observations(spark, tables_dir))


def weather_duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station hours stored more than once and how many value versions they have."""
    return weather.duplicate_conflicts(observations(spark, tables_dir))


def weather_station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours in each station's stored history."""
    return timeseries.missing_hours(observations(spark, tables_dir), STATION)


def weather_history_repair(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Hours to insert, update or fetch again; the repaired history is written to ``target`` or a new folder."""
    fetched = weather.flatten_pages(pages(spark, tables_dir), also=("fetched_at",))
    stored = observations(spark, tables_dir)
    folder = fresh_dir(spark, "repairs")
    found = spark.read.parquet(io.write_snapshot(history.repairs(fetched, stored), f"{folder}/found"))
    io.write_snapshot(history.repaired(stored, found), target or f"{folder}/weather_obs")
    return found.drop("fetched_at")


def forecast_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history that each forecaster run could read when it started, and how much of it was corrected since."""
    runs = read_table(spark, tables_dir, "runs").where(F.map_contains_key("params", "horizon"))
    return history.readable_at_start(runs, observations(spark, tables_dir))


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per station from cleaned history."""
    return weather.daily_summary(weather_history_clean(spark, tables_dir))


def weather_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact column profile of stored history per station and feature."""
    return profiling.profile(observations(spark, tables_dir), STATION, FEATURES)


def weather_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quantiles and distinct counts per station and feature."""
    return profiling.profile_approx(observations(spark, tables_dir), STATION, FEATURES)


def weather_constraint_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, requiredness and value range per station and feature, from history below the mark."""
    baseline = profiling.below_mark(weather_history_clean(spark, tables_dir), STATION)
    return profiling.infer_constraints(baseline, STATION, FEATURES)


def weather_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies of the new batch against the inferred constraints."""
    constraints = weather_constraint_infer(spark, tables_dir)
    return profiling.check_constraints(new_batch(spark, tables_dir), constraints, STATION, FEATURES)


def weather_drift_gate(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Per station and feature, the drift of the new batch, that of a usual day, and the batch verdict."""
    baseline = profiling.below_mark(observations(spark, tables_dir), STATION).withColumn("day", F.to_date("time"))
    distances = profiling.drift_distances(new_batch(spark, tables_dir), baseline, STATION, FEATURES)
    return profiling.drift_gate(distances, STATION, threshold)


def filled_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned history on a complete hourly grid, forward-filled, with positions."""
    return timeseries.hourly_fill(weather_history_clean(spark, tables_dir), STATION, FEATURES)


def weather_hourly_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of every station's span, forward-filled from the latest earlier value."""
    return filled_grid(spark, tables_dir).select("station", "time", *FEATURES, "present")


def forecast_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """72-hour inputs and 24-hour targets cut from each station's filled temperature."""
    return timeseries.forecast_windows(filled_grid(spark, tables_dir), STATION, "tmp", WINDOW, HORIZON)


def forecast_windows_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """72-hour inputs with the next single hour as target."""
    return timeseries.one_step_windows(filled_grid(spark, tables_dir), STATION, "tmp", WINDOW)


def split_forecast_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast windows with their chronological train/valid/test label."""
    return timeseries.split_windows(filled_grid(spark, tables_dir), STATION, "tmp", WINDOW, HORIZON, SPLIT_RATIOS)


def forecast_chunks(grid: DataFrame) -> DataFrame:
    """Filled temperature in runs of hours with the bounds of the chronological split, written once for several reads."""
    chunks = timeseries.split_chunks(grid, STATION, "tmp", WINDOW, HORIZON, SPLIT_RATIOS)
    return grid.sparkSession.read.parquet(io.write_snapshot(chunks, f"{fresh_dir(grid.sparkSession, 'forecast')}/chunks"))


def forecast_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronological 6:3:1 split of each station's forecast windows."""
    return split_forecast_windows(spark, tables_dir).select("station", "start_time", "split")


def persistence_forecast_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the same-as-yesterday forecast per station: the baseline to beat."""
    test = split_forecast_windows(spark, tables_dir).where(F.col("split") == "test")
    scored = test.withColumn("prediction", timeseries.persistence_prediction("features", HORIZON))
    m = timeseries.regression_metrics(scored, STATION)
    return m.select("station", F.col("windows").alias("test_windows"), "mae", "mse", "rmse")


def source_path(tables_dir: str, name: str) -> str:
    """Path of a table file, for readers that take a path (such as streams)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
