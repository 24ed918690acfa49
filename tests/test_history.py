"""Repairs of stored weather history and errors per customer group."""

import math

from pyspark.sql import functions as F

from cairn.operators import history, weather
from cairn.plans import weather as weather_plans


def test_repairs(spark, tables_dir):
    """A made-up history: the fetched hours, stored a day before, without hour 5 and with other temperatures at hour 7."""
    flat = weather.flatten_pages(weather_plans.pages(spark, tables_dir), also=("fetched_at",)).persist()
    hour = F.hour("time")
    stored = flat.where(hour != 5).withColumn("tmp", F.when(hour == 7, F.col("tmp") + 1).otherwise(F.col("tmp")))
    stored = stored.select("station", "time", *weather.FEATURES, (F.col("fetched_at") - F.expr("INTERVAL 1 DAY")).alias("loaded_at"))
    found = history.repairs(flat, stored)
    rows = {(r.station, r.time): r for r in found.where("action <> 'request'").collect()}
    assert {(r.action, k[1].hour) for k, r in rows.items()} == {("insert", 5), ("update", 7)}
    fetched = {(r.station, r.time): r for r in flat.collect()}
    assert all(r.tmp == fetched[k].tmp for k, r in rows.items())
    after = history.repaired(stored, found)
    assert after.count() == stored.count() + len(rows) and stored.exceptAll(after).isEmpty()
    assert history.repairs(flat, after).where("action <> 'request'").isEmpty()


def test_repaired_history_is_written(spark, tables_dir, tmp_path):
    weather_plans.weather_history_repair(spark, tables_dir, str(tmp_path / "history"))
    stored, after = weather_plans.observations(spark, tables_dir), spark.read.parquet(str(tmp_path / "history"))
    assert stored.exceptAll(after).isEmpty()
