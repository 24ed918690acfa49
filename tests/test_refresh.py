"""The forecast refresh stops before training when its ingest accepts nothing."""

import os

from cairn.plans import refresh


def test_stops_without_new_rows(spark, small_dir, tmp_path):
    for table in ("weather_pages", "weather_obs"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        (rows.where("http_status <> 200") if table == "weather_pages" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    row = refresh.forecast_refresh(spark, str(tmp_path)).first()
    assert (row["action"], row["run_id"], row["score"], row["improved"]) == ("stop", None, None, False)


def test_stops_after_drift(spark, small_dir, tmp_path):
    """With a threshold that every batch exceeds, all polls are rejected."""
    for table in ("weather_pages", "weather_obs"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        if table == "weather_pages":
            polls = [r[0] for r in rows.where("http_status = 200").select("poll_id").distinct().orderBy("poll_id").limit(1).collect()]
            rows = rows.where(rows["poll_id"].isin(polls))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    row = refresh.forecast_refresh(spark, str(tmp_path), threshold=-2.0).first()
    assert row["action"] == "stop" and "rejected_batch" in row["detail"]
