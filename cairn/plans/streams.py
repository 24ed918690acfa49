"""Streaming queries over a folder of tables: each drains its source stream and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.sources.tables import fresh_dir, read_table
from cairn.streaming import jobs


def source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def request_volume_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly request and delivery counts per endpoint, maintained by a watermarked stream."""
    out_dir = out_dir or fresh_dir(spark, "streams", "request_volume")
    jobs.request_volume(spark, source(tables_dir, "score_requests"), out_dir)
    return jobs.request_volume_result(spark, out_dir)


def live_leaderboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """Top three runs of every experiment, kept current while runs stream in."""
    out_dir = out_dir or fresh_dir(spark, "streams", "leaderboard")
    jobs.live_leaderboard(spark, source(tables_dir, "runs"), out_dir, k)
    return jobs.leaderboard_result(spark, out_dir)


def weather_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, threshold: float = 0.01
) -> DataFrame:
    """Gated incremental ingest of landing pages: the rows appended to history."""
    out_dir = out_dir or fresh_dir(spark, "streams", "weather_ingest")
    obs = read_table(spark, tables_dir, "weather_obs")
    jobs.weather_ingest(spark, source(tables_dir, "weather_pages"), obs, out_dir, threshold)
    return jobs.ingest_result(spark, out_dir)
