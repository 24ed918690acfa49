"""Streams equal their batch results, over many small files and across a restart."""

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.plans import streams, streams_sql
from cairn.streaming import jobs
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def _split_copy(spark, tables_dir, name, order_col, parts):
    """The table rewritten as ``parts`` files in ``order_col`` order, to drive several micro-batches."""
    src = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="run-src-")
    ranked = src.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    files = []
    for i in range(1, parts + 1):
        d = os.path.join(folder, f"part{i:03d}")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    flat = tempfile.mkdtemp(prefix="run-flat-")
    for n, f in enumerate(files):
        os.link(f, os.path.join(flat, f"{n:05d}.parquet"))
    return flat


def test_request_volume_equals_batch(spark, tables_dir, duck):
    df = streams.request_volume_stream(spark, tables_dir)
    cols = df.columns
    assert_same_rows(
        rows_of_spark(df, cols), rows_of_duck(duck, streams_sql.REQUEST_VOLUME_STREAM_SQL, cols), cols, ["endpoint", "hour"]
    )


def test_request_volume_over_micro_batches_and_restart(spark, tables_dir, duck):
    src = _split_copy(spark, tables_dir, "score_requests", "received_at", 6)
    out = tempfile.mkdtemp(prefix="run-vol-")
    jobs.request_volume(spark, src, out, max_files=2)
    first = sorted(map(tuple, jobs.request_volume_result(spark, out).collect()))
    jobs.request_volume(spark, src, out, max_files=2)
    again = sorted(map(tuple, jobs.request_volume_result(spark, out).collect()))
    assert first == again
    df = jobs.request_volume_result(spark, out)
    cols = df.columns
    assert_same_rows(
        rows_of_spark(df, cols), rows_of_duck(duck, streams_sql.REQUEST_VOLUME_STREAM_SQL, cols), cols, ["endpoint", "hour"]
    )


def test_leaderboard_equals_batch_over_micro_batches(spark, tables_dir, duck):
    src = _split_copy(spark, tables_dir, "runs", "run_id", 5)
    out = tempfile.mkdtemp(prefix="run-lb-")
    jobs.live_leaderboard(spark, src, out, max_files=1)
    df = jobs.leaderboard_result(spark, out)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, streams_sql.LIVE_LEADERBOARD_SQL, cols), cols, ["experiment", "rank"])
    jobs.live_leaderboard(spark, src, out, max_files=1)
    assert sorted(map(tuple, jobs.leaderboard_result(spark, out).collect())) == sorted(map(tuple, df.collect()))


def _replay(pages: pd.DataFrame, obs: pd.DataFrame, threshold: float) -> set:
    """Brute-force sequential ingest in pandas, poll by poll, for comparison."""
    from cairn.operators.weather import FEATURES

    hist = obs[["station", "time", *FEATURES]].copy()
    appended = set()
    for poll in sorted(pages.poll_id.unique()):
        flat = pages[pages.poll_id == poll]
        for st, rows in flat.groupby("station"):
            h = hist[hist.station == st]
            mark = h.time.max() if len(h) else None
            new = rows if mark is None else rows[rows.time > mark]
            if new.empty:
                continue
            base = h[h.time < mark] if mark is not None else h.iloc[0:0]
            reject = False
            for f in FEATURES:
                b = base[f].dropna()
                t = new[f].dropna()
                if len(b) == 0 or len(t) == 0:
                    continue
                lo, hi = b.min(), b.max()

                def bins(v):
                    if hi == lo:
                        return pd.Series(0, index=v.index)
                    return (10 * (v - lo) / (hi - lo) // 1).astype(int).clip(0, 9)

                def shares(v):
                    return bins(v).value_counts(normalize=True).reindex(range(10), fill_value=0)

                days = base.time.dt.floor("D")
                inner = base[(days > days.min()) & (days < days.max())].dropna(subset=[f])
                by_day = pd.crosstab(inner.time.dt.floor("D").to_numpy(), bins(inner[f]).to_numpy(), normalize="index")
                usual = (by_day.reindex(columns=range(10), fill_value=0) - shares(b)).abs().max().max() if len(inner) else 0
                if (shares(b) - shares(t)).abs().max() > usual + threshold:
                    reject = True
            if not reject:
                appended |= {(st, t) for t in new.time}
                hist = pd.concat([hist, new[["station", "time", *FEATURES]]])
    return appended


@pytest.mark.parametrize("threshold", [0.01, 1.0])
def test_ingest_equals_sequential_replay(spark, small_dir, threshold):
    from cairn.operators import weather

    pages = spark.read.parquet(os.path.join(small_dir, "weather_pages.parquet"))
    flat = weather.flatten_pages(pages, ("poll_id",)).toPandas()
    obs = spark.read.parquet(os.path.join(small_dir, "weather_obs.parquet")).toPandas()
    for f in weather.FEATURES:
        obs[f] = obs[f].astype(float)
    want = _replay(flat, obs, threshold)
    out = tempfile.mkdtemp(prefix="run-ing-")
    got_df = streams.weather_ingest(spark, small_dir, out, threshold)
    got = {(r.station, r.time) for r in got_df.collect()}
    assert got == {(s, pd.Timestamp(t).to_pydatetime()) for s, t in want}
    again = streams.weather_ingest(spark, small_dir, out, threshold)
    assert again.count() == got_df.count()


def test_polls_of_all_stations_are_gated_in_few_jobs(spark, tmp_path):
    """Made-up hourly readings; the number of Spark jobs doesn't grow with the polls, and distances equal the batch operator's."""
    from cairn.operators import profiling, weather

    first = pd.Timestamp("2024-01-01")
    reading = lambda h: {"tmp": float(h % 24), "rh": float(h * 7 % 31)}
    blank = dict.fromkeys(weather.FEATURES)
    at = lambda h: (first + pd.Timedelta(hours=h)).to_pydatetime()
    stored = [(s, at(h), *{**blank, **reading(h)}.values()) for s in ("a", "b") for h in range(240)]
    obs = spark.createDataFrame(stored, "station string, time timestamp_ntz, " + ", ".join(f"{c} double" for c in weather.FEATURES))

    def body(h):
        item = {"tm": f"{at(h):%Y-%m-%d %H:%M}", "ta": str(reading(h)["tmp"]), "hm": str(reading(h)["rh"])}
        return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [item]}}}})

    used = {}
    for polls in (1, 6):
        rows = [(2 * p + i, p, s, "20240111", "00", at(240 + p), 200, body(240 + p)) for p in range(polls) for i, s in enumerate("ab")]
        spark.createDataFrame(rows, jobs.PAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/pages{polls}")
        spark.sparkContext.setJobGroup(f"gate{polls}", "gate")
        jobs.weather_ingest(spark, f"{tmp_path}/pages{polls}", obs, f"{tmp_path}/out{polls}", 1.0)
        used[polls] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"gate{polls}"))
        assert jobs.ingest_result(spark, f"{tmp_path}/out{polls}").count() == 2 * polls
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert used[6] <= used[1] + 2
    flat = weather.flatten_pages(spark.read.parquet(f"{tmp_path}/pages1"))
    base = profiling.below_mark(obs, ["station"]).withColumn("day", F.to_date("time"))
    want = profiling.drift_gate(profiling.drift_distances(flat, base, ["station"], weather.FEATURES), ["station"], 1.0)
    got = spark.read.parquet(f"{tmp_path}/out1/drift/gate=0").select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() == 14


def test_scored_micro_batches_leave_no_shuffle_files(spark, tables_dir, tmp_path):
    def files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if "shuffle_" in (name := found.apply(i).getName())}

    before = files()
    source = os.path.join(tables_dir, "score_requests.parquet")
    jobs.stream_scoring(spark, source, str(tmp_path), lambda batch: batch.dropDuplicates(["request_id"]))
    assert not files() - before
    rows = spark.read.parquet(f"{tmp_path}/scored")
    assert rows.count() == spark.read.parquet(source).select("request_id").distinct().count()
