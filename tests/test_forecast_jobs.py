"""Forecaster statistics, residuals and scheduled forecasts against plain window-by-window versions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.models import forecast as fc
from cairn.models import served
from cairn.models.residuals import drift_by_week, hourly_residuals
from cairn.operators import timeseries
from cairn.plans import forecast, weather


@pytest.fixture(scope="module")
def chunks(spark, tables_dir):
    return forecast.chunks_by_split(spark, tables_dir)


@pytest.fixture(scope="module")
def windows(spark, tables_dir):
    return weather.split_forecast_windows(spark, tables_dir).toPandas()


def test_statistics_equal_those_of_windows(chunks, windows):
    stats = fc.sufficient_stats(chunks, forecast.W, forecast.P)
    assert set(stats) == {"train", "valid", "test"}
    for part, own in windows.groupby("split"):
        x = np.hstack([np.stack(own["features"]), np.ones((len(own), 1))])
        y = np.stack(own["label"])
        assert stats[part]["n"] == len(own)
        assert np.allclose(stats[part]["xtx"], x.T @ x, rtol=1e-10)
        assert np.allclose(stats[part]["xty"], x.T @ y, rtol=1e-10)
        assert math.isclose(stats[part]["yty"], (y * y).sum(), rel_tol=1e-10)


def test_residuals_equal_those_of_windows(spark, chunks, windows):
    model, _, _ = forecast.fit_shared(chunks)
    test = windows[windows["split"] == "test"]
    errors = model.predict_array(np.stack(test["features"])) - np.stack(test["label"])
    weeks: dict[tuple, list[float]] = {}
    for station, start, row in zip(test["station"], test["start_time"], errors, strict=True):
        for step, e in enumerate(row):
            day = (start + dt.timedelta(hours=forecast.W + step)).date()
            weeks.setdefault((station, day - dt.timedelta(days=day.weekday())), []).append(e)
    hourly = hourly_residuals(chunks, ["station"], served.packed(model), forecast.W, forecast.P)
    got = {(r.station, r.week): r for r in drift_by_week(hourly, ["station"]).collect()}
    assert set(got) == set(weeks)
    for key, e in weeks.items():
        assert got[key].residuals == len(e)
        assert math.isclose(got[key].mean_residual, np.mean(e), abs_tol=1e-9)
        assert math.isclose(got[key].sd_residual, np.std(e), abs_tol=1e-9)
    for r in forecast.test_metrics(chunks, model).collect():
        own = errors[(test["station"] == r.station).to_numpy()]
        assert r.test_windows == len(own)
        assert math.isclose(r.test_mae, np.abs(own).mean(), rel_tol=1e-9)
        assert math.isclose(r.test_rmse, np.sqrt((own**2).mean()), rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_latest_hours_equal_the_filled_grid(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = {}
    for station, own in weather.filled_grid(spark, folder).select("station", "time", "tmp").toPandas().groupby("station"):
        own = own.sort_values("time").tail(72)
        if len(own) == 72 and own["tmp"].notna().all():
            want[station] = (own["time"].max().to_pydatetime(), own["tmp"].tolist())
    got = timeseries.latest_hours(weather.weather_history_clean(spark, folder), ["station"], "tmp", 72)
    assert want and {r.station: (r.newest, r["values"]) for r in got.collect()} == want


def test_latest_hours_need_enough_values(spark):
    """Made-up stations: gaps filled from before the last three hours, too short, and without an early value."""
    at = lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
    rows = [("a", at(0), 5.0), ("a", at(9), None), ("a", at(10), 7.0), ("b", at(0), 1.0), ("b", at(1), 1.0), ("c", at(0), None), ("c", at(4), float("nan")), ("c", at(5), 2.0)]
    frame = spark.createDataFrame(rows, "station string, time timestamp_ntz, tmp double")
    got = timeseries.latest_hours(frame, ["station"], "tmp", 3).collect()
    assert [(r.station, r.newest, r["values"]) for r in got] == [("a", at(10), [5.0, 5.0, 7.0])]


def test_station_forecast(spark, tables_dir, tmp_path):
    chunks = forecast.chunks_by_split(spark, tables_dir)
    model, _, _ = forecast.fit_shared(chunks)
    history, log = weather.weather_history_clean(spark, tables_dir), str(tmp_path / "log")
    made = forecast.forecast_stations(history, "runs:/a", served.packed(model), log).collect()
    newest = {r.station: r.newest_time for r in weather.weather_high_water_mark(spark, tables_dir).collect()}
    assert {(r.station, r.time) for r in made} == {(s, t + dt.timedelta(hours=h)) for s, t in newest.items() for h in range(1, 25)}
    one = made[0].station
    alone = forecast.forecast_stations(history.where(F.col("station") == one), "runs:/a", served.packed(model), log).collect()
    assert sorted(alone) == sorted(r for r in made if r.station == one)
    logged = spark.read.parquet(log).collect()
    assert sorted(r.station for r in logged) == sorted(newest)  # the second run added nothing
    assert all(len(r.inputs) == 72 and len(r.forecast) == 24 and r.model_uri == "runs:/a" for r in logged)


def test_station_forecast_beside_measured_values(spark, tables_dir):
    rows = forecast.station_forecast(spark, tables_dir).collect()
    fetched = {(r.station, r.time): r.tmp for r in weather.weather_pages_flatten(spark, tables_dir).collect()}
    assert rows and all(math.isfinite(r.forecast) and r.observed == fetched.get((r.station, r.time)) for r in rows)
