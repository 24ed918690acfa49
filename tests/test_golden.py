"""Small worked examples for each operator, on rows the tests build."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cairn.models import digits as dm
from cairn.operators import profiling, registry, runs, timeseries, weather

T0 = dt.datetime(2024, 1, 1, 0, 0)


def _series(spark, values, station="s1", start=T0):
    rows = [(station, start + dt.timedelta(hours=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station string, time timestamp_ntz, tmp double")


def _grid(spark, values, **kw):
    return timeseries.hourly_fill(_series(spark, values), ["station"], ["tmp"], **kw)


def test_forward_fill_keeps_leading_gap(spark):
    got = [r.tmp for r in _grid(spark, [None, 1, None, float("nan"), 4]).orderBy("time").collect()]
    assert got == [None, 1.0, 1.0, 1.0, 4.0]


def test_forward_fill_carries_across_buckets(spark):
    vals = [5.0] + [None] * 30 + [7.0] + [None] * 5
    got = [r.tmp for r in _grid(spark, vals, bucket_hours=4).orderBy("time").collect()]
    assert got == [5.0] * 31 + [7.0] * 6


def test_grid_fills_missing_hours(spark):
    rows = [("s", T0, 1.0), ("s", T0 + dt.timedelta(hours=3), 4.0)]
    df = spark.createDataFrame(rows, "station string, time timestamp_ntz, tmp double")
    g = timeseries.hourly_fill(df, ["station"], ["tmp"]).orderBy("time").collect()
    assert [r.present for r in g] == [True, False, False, True]
    assert [r.tmp for r in g] == [1.0, 1.0, 1.0, 4.0]


@pytest.mark.parametrize("chunk", [2048, 4, 5])
def test_multi_step_windows_example(spark, chunk):
    w = timeseries.forecast_windows(_grid(spark, range(10)), ["station"], "tmp", 3, 2, chunk_hours=chunk)
    got = [(r.features, r.label) for r in w.orderBy("start_time").collect()]
    assert len(got) == 5
    assert got[-1] == ([4.0, 5.0, 6.0], [7.0, 8.0])
    assert got[0] == ([0.0, 1.0, 2.0], [3.0, 4.0])


def test_last_complete_window_is_left_out(spark):
    assert timeseries.forecast_windows(_grid(spark, range(96)), ["station"]).count() == 0
    assert timeseries.forecast_windows(_grid(spark, range(97)), ["station"]).count() == 1
    kept = timeseries.forecast_windows(_grid(spark, range(96)), ["station"], include_last=True)
    assert kept.count() == 1


@pytest.mark.parametrize("chunk", [2048, 3])
def test_one_step_windows_example(spark, chunk):
    w = timeseries.one_step_windows(_grid(spark, range(10)), ["station"], "tmp", 3, chunk_hours=chunk)
    got = [(r.features, r.label) for r in w.orderBy("start_time").collect()]
    assert len(got) == 7 and got[-1] == ([6.0, 7.0, 8.0], 9.0)


def test_windows_with_nulls_are_dropped(spark):
    w = timeseries.forecast_windows(_grid(spark, [None, None, 1, 2, 3, 4, 5, 6]), ["station"], "tmp", 2, 1)
    # Starts 0..4 exist (the last complete window is left out); 0 and 1 hold NULLs.
    assert [r.features for r in w.orderBy("start_time").collect()] == [[1.0, 2.0], [2.0, 3.0], [3.0, 4.0]]


def test_ratio_cuts():
    assert timeseries.ratio_cuts(20, [1, 2, 3]) == [3, 10]
    assert timeseries.ratio_cuts(624, [6, 3, 1]) == [374, 562]
    assert timeseries.ratio_cuts(15, [6, 3, 1]) == [9, 13]


@pytest.mark.parametrize("chunk", [2048, 7])
def test_split_positions_cross_chunks(spark, chunk):
    w = timeseries.split_windows(_grid(spark, range(111)), ["station"], "tmp", 3, 2, chunk_hours=chunk)
    rows = w.orderBy("start_time").collect()
    n = len(rows)
    assert [r.idx for r in rows] == list(range(n))
    c1, c2 = timeseries.ratio_cuts(n, [6, 3, 1])
    assert [r.split for r in rows] == ["train"] * c1 + ["valid"] * (c2 - c1) + ["test"] * (n - c2)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([("s", [1.0, 2.0, 3.0], [2.0, 2.0, 5.0])], "station string, label array<double>, prediction array<double>")
    m = timeseries.regression_metrics(df, ["station"]).first()
    assert m.mae == pytest.approx(1.0)
    assert m.mse == pytest.approx(1.666667, abs=1e-6)
    assert m.rmse == pytest.approx(1.290994, abs=1e-6)


def test_backfill_plan_example(spark):
    obs = spark.createDataFrame([("s", dt.datetime(2021, 10, 1, 5))], "station string, time timestamp_ntz")
    got = [(r.req_date, r.start_hh) for r in weather.backfill_plan(obs, dt.datetime(2021, 10, 4, 9)).orderBy("req_date").collect()]
    assert got == [("20211001", "06"), ("20211002", "00"), ("20211003", "00")]
    done = spark.createDataFrame([("s", dt.datetime(2021, 10, 3, 23))], "station string, time timestamp_ntz")
    assert weather.backfill_plan(done, dt.datetime(2021, 10, 4, 9)).count() == 0


def test_blank_rain_is_zero_and_blank_temperature_is_missing(spark):
    # A landing page made up for the test.
    body = (
        '{"response":{"header":{"resultCode":"00"},"body":{"items":{"item":['
        '{"tm":"2024-01-01 00:00","ta":"","rn":"","wd":"=","ws":"1.5","pa":"990","ps":"1000","hm":"50"}]}}}}'
    )
    pages = spark.createDataFrame(
        [(1, 1, "s", "20240101", "00", T0, 200, body)],
        "page_id long, poll_id long, station string, req_date string, start_hh string, fetched_at timestamp_ntz, "
        "http_status int, body string",
    )
    r = weather.flatten_pages(pages).first()
    assert r.precip == 0.0 and r.tmp is None and r.wd is None and r.malformed == 1 and r.ws == 1.5


def test_drift_distance_example(spark):
    # Baseline [0, 0, 1, 1] puts half in the first and half in the last bin; the
    # batch [0, 0, 0, 0.5] has three quarters in the first, a quarter in bin 5.
    day = dt.date(2025, 1, 1)
    base = spark.createDataFrame([("s", day, x) for x in (0.0, 0.0, 1.0, 1.0)], "station string, day date, x double")
    batch = spark.createDataFrame([("s", 0.0), ("s", 0.0), ("s", 0.0), ("s", 0.5)], "station string, x double")
    d = profiling.drift_gate(profiling.drift_distances(batch, base, ["station"], ["x"]), ["station"], 0.01).first()
    assert d.distance == pytest.approx(0.5) and d.usual == 0.0
    assert d.rejected


def test_usual_drift_example(spark):
    # The middle day has only zeros, half of the baseline's values: a batch that differs as much is no drift.
    rows = [("s", dt.date(2025, 1, d), x) for d, x in ((1, 1.0), (1, 1.0), (2, 0.0), (2, 0.0), (3, 1.0), (3, 0.0), (3, 1.0), (3, 0.0))]
    base = spark.createDataFrame(rows, "station string, day date, x double")
    batch = spark.createDataFrame([("s", 0.0), ("s", None)], "station string, x double")
    d = profiling.drift_gate(profiling.drift_distances(batch, base, ["station"], ["x"]), ["station"], 0.01).first()
    assert d.usual == pytest.approx(0.5) and d.distance == pytest.approx(0.5) and not d.rejected
    assert (d.baseline_n, d.batch_n) == (8, 1)


def test_improvement_gate_example(spark):
    rows = [("e", f"r{i}", T0 + dt.timedelta(hours=i), {"mae": v}) for i, v in enumerate([3.0, 4.0, 3.0, 0.0, 1.0])]
    df = spark.createDataFrame(rows, "experiment string, run_id string, started_at timestamp_ntz, metrics map<string,double>")
    got = [r.kept for r in runs.improvement_gate(df).orderBy("started_at").collect()]
    assert got == [True, False, False, True, False]
    across = runs.improvement_gate(df, bucket_format="yyyy-MM-dd HH:mm:ss")
    assert [r.kept for r in across.orderBy("started_at").collect()] == got


def test_staged_top_k_example(spark):
    rows = [(i, "e", v) for i, v in enumerate([10.0, 9.0, 2.5, 3.0])]
    df = spark.createDataFrame(rows, "id long, experiment_name string, val_mae double")
    assert sorted(r.val_mae for r in registry.staged_top_k(df, 3).collect()) == [2.5, 3.0, 9.0]


@pytest.mark.parametrize("challenger,strict,action", [(1.5, False, "update"), (2.0, False, "update"), (2.0, True, "keep"), (2.5, False, "keep")])
def test_promotion_examples(spark, challenger, strict, action):
    champions = spark.createDataFrame(
        [("m", "production", "old", "gbt", "mae", 2.0, "uri:old", T0)],
        "model_name string, alias string, run_id string, model_type string, metric string, metric_score double, "
        "model_uri string, updated_at timestamp_ntz",
    )
    new = spark.createDataFrame([("m", "new", {"mae": challenger}, "uri:new")], "experiment string, run_id string, metrics map<string,double>, model_uri string")
    d = registry.promotion_decisions(new, champions, strict=strict).first()
    assert d.action == action
    assert d.run_id == ("new" if action == "update" else "old")
    snap = registry.promoted_registry(champions, registry.promotion_decisions(new, champions, strict=strict))
    again = registry.promoted_registry(snap, registry.promotion_decisions(new, snap, strict=strict))
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, again.collect()))


def test_percentages_examples(spark):
    df = spark.createDataFrame([([0.0, math.log(3.0)],), ([1000.0, 1000.0],)], "z array<double>")
    out = df.select(dm.percentages(F.col("z")).alias("p")).withColumn("a", dm.answer(F.col("p"))).collect()
    assert out[0].p == [25.0, 75.0] and out[0].a == 1
    assert out[1].p == [50.0, 50.0] and out[1].a == 0


def test_successive_halving_replay(spark):
    # Four trials; step values chosen so that halving keeps 2 then 1.
    vals = {0: [1.0, 1.0, 1.0], 1: [2.0, 0.5, 0.1], 2: [3.0, 3.0, 3.0], 3: [4.0, 4.0, 4.0]}
    rows = []
    for tid, series in vals.items():
        for step, v in zip([1, 2, 4], series):
            rows.append(("e", tid, step, T0, {"loss": v}))
    df = spark.createDataFrame(rows, "experiment string, trial_id long, step int, reported_at timestamp_ntz, metrics map<string,double>")
    got = {(r.rung, r.trial_id): r.kept for r in runs.successive_halving(df).collect()}
    assert got == {(1, 0): True, (1, 1): True, (1, 2): False, (1, 3): False, (2, 1): True, (2, 0): False, (4, 1): True}


def test_param_effect_tasks_follow_the_rows(spark):
    rows = [("e", i, {"eta": str(i), "depth": str(i % 3)}, {"mae": float(-i), "rmse": 1.0}) for i in range(40)]
    df = spark.createDataFrame(rows, "experiment string, trial_id long, params map<string,string>, metrics map<string,double>")
    out = runs.param_effects(df, rows_per_task=20)
    assert out.rdd.getNumPartitions() == 9
    got = {(r.param, r.metric): (r.runs, r.effect) for r in out.collect()}
    assert got["eta", "mae"] == (40, -1.0) and got["eta", "rmse"] == (40, None) and len(got) == 4
