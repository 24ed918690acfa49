"""Forecaster jobs: fit, search and scoring of the 72-in, 24-out temperature model."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.models import forecast as fc
from cairn.models import served
from cairn.models.residuals import drift_by_week, hourly_residuals
from cairn.models.search import Choice, LogUniform, draw_trials
from cairn.models.store import ModelStore
from cairn.operators import registry, timeseries, validation
from cairn.plans import weather
from cairn.sources import runlog
from cairn.sources.io import saved, write_snapshot
from cairn.sources.predictionlog import append_log, logged
from cairn.sources.tables import fresh_dir, read_table, work_dir

EXPERIMENT = "forecast_main"
W, P = weather.WINDOW, weather.HORIZON

SEARCH_SPACE = {"penalty": LogUniform(1e-3, 1e3), "lags": Choice((24, 48, 72))}


def chunks_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of hours with the bounds of their train, valid and test windows, saved, since fits and tests both read them."""
    return saved(weather.forecast_chunks(weather.filled_grid(spark, tables_dir)))


def fit_shared(chunks: DataFrame, penalties=fc.DEFAULT_PENALTIES, lags=fc.DEFAULT_LAGS):
    """One model for all stations: train statistics fit, valid statistics choose."""
    stats = fc.sufficient_stats(chunks, W, P)
    if "train" not in stats:
        raise ValueError("no training windows")
    valid = stats.get("valid", stats["train"])
    model, trials = fc.grid_search(stats["train"], valid, W, P, penalties, lags)
    return model, trials, stats


def test_metrics(chunks: DataFrame, model: fc.RidgeForecaster) -> DataFrame:
    """Per station with train and test windows: their counts, and test MAE and RMSE over all 24 steps."""
    errors = hourly_residuals(chunks, ["station"], served.packed(model), W, P).groupBy("station").agg(
        (F.sum("absolute") / F.sum("residuals")).alias("test_mae"),
        F.sqrt(F.sum(F.col("squares") + F.col("residuals") * F.col("mean") * F.col("mean")) / F.sum("residuals")).alias("test_rmse"),
    )
    size = lambda k: F.sum(F.col("bounds")[k + 1] - F.col("bounds")[k])
    counts = chunks.groupBy("station").agg(size(0).alias("train_windows"), size(2).alias("test_windows"))
    out = counts.where("train_windows > 0 and test_windows > 0").join(errors, "station")
    return out.select("station", "train_windows", "test_windows", "test_mae", "test_rmse")


def save_and_log(spark: SparkSession, model: fc.RidgeForecaster, metrics: dict, trial_id=None, experiment=EXPERIMENT):
    params = {"lags": model.lags, "penalty": model.penalty, "window": model.window, "horizon": model.horizon}
    rec = runlog.run_record(experiment, params, metrics, trial_id=trial_id)
    store = ModelStore(work_dir(spark, "models"))
    uri = f"runs:/{rec['run_id']}/model"
    served.publish(spark, store, uri, model)
    rec["model_uri"] = uri
    runlog.log_runs(spark, [rec], work_dir(spark, "runlog"))
    return rec


def forecast_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the shared ridge forecaster on train windows, tune on valid, report test error per station.

    The fitted model is saved under a model URI and the fit is logged as a run.
    """
    chunks = chunks_by_split(spark, tables_dir)
    model, trials, stats = fit_shared(chunks)
    out = test_metrics(chunks, model)
    best = min(trials, key=lambda t: t["valid_mse"])
    save_and_log(spark, model, {"valid_mse": best["valid_mse"], "train_windows": stats["train"]["n"]})
    return out


def forecast_search(spark: SparkSession, tables_dir: str, trials: int = 10, seed: int = 42) -> DataFrame:
    """Draw trials, fit and score each, log every trial as a run and flag the best.

    All trials reuse one pass of sufficient statistics; each fit is a small solve.
    """
    stats = fc.sufficient_stats(chunks_by_split(spark, tables_dir), W, P)
    valid = stats.get("valid", stats["train"])
    table = draw_trials(spark, SEARCH_SPACE, trials, seed).collect()
    results = []
    for t in table:
        beta = fc.solve(stats["train"], W, int(t.lags), float(t.penalty))
        mse = fc.sse(valid, beta, W, int(t.lags)) / max(valid["n"] * P, 1)
        results.append((t, fc.RidgeForecaster(W, P, int(t.lags), float(t.penalty), beta), mse))
    best_id = min(results, key=lambda r: (r[2], r[0].trial_id))[0].trial_id
    rows = []
    for t, model, mse in results:
        rec = save_and_log(spark, model, {"valid_mse": mse}, trial_id=int(t.trial_id), experiment=f"{EXPERIMENT}_search")
        rows.append((int(t.trial_id), int(t.lags), float(t.penalty), float(mse), rec["run_id"], rec["model_uri"], t.trial_id == best_id))
    return spark.createDataFrame(
        rows, "trial_id long, lags int, penalty double, valid_mse double, run_id string, model_uri string, best boolean"
    )


def temperature_requests(requests: DataFrame, champions: DataFrame) -> DataFrame:
    """Temperature requests, one per request_id, with validation and model resolution."""
    req = requests.where(F.col("endpoint") == "temperature")
    req = validation.with_payload(req)
    v = F.col("_v")
    checked = req.select(
        "request_id", "endpoint", "model_name", "received_at",
        validation.request_error(F.col("endpoint"), v).alias("_verr"),
        validation.series_doubles(v).alias("series"),
    ).dropDuplicates(["request_id"])
    resolved = registry.resolve_models(checked, champions)
    return resolved.withColumn("error", F.coalesce(F.col("_verr"), F.col("error"))).drop("_verr")


def score_forecasts(resolved: DataFrame, models: Iterable[dict[str, served.Artifact]]) -> DataFrame:
    """Forecast valid requests with the model of their resolved URI; rows with an error get a NULL forecast."""
    out = served.predict(resolved, models, "series", "forecast")
    return out.select("request_id", "model_name", "error", "forecast", "endpoint", "received_at")


def forecast_scoring_with(spark: SparkSession, tables_dir: str, store_root: str, log: str | None = None) -> DataFrame:
    """Score temperature requests with the champions' forecasters found in a model store, and log each once."""
    champions = read_table(spark, tables_dir, "champions")
    resolved = temperature_requests(read_table(spark, tables_dir, "score_requests"), champions)
    models = served.stored(spark, ModelStore(store_root), registry.production_uris(champions))
    return logged(score_forecasts(resolved, models), ["forecast"], log)


def champion_forecaster(spark: SparkSession, tables_dir: str, store_root: str | None = None, chunks: DataFrame | None = None) -> tuple[str, served.Artifact]:
    """URI and artifact of the production forecaster.

    While the registry's artifact isn't stored, one is fitted on the station
    history (``chunks``, if the caller has them), saved and logged as a run.
    """
    store = ModelStore(store_root or work_dir(spark, "models"))
    found = served.champion(spark, read_table(spark, tables_dir, "champions"), EXPERIMENT, store)
    if found:
        return found
    model, trials, _ = fit_shared(chunks_by_split(spark, tables_dir) if chunks is None else chunks)
    rec = save_and_log(spark, model, {"valid_mse": min(t["valid_mse"] for t in trials)})
    return rec["model_uri"], served.packed(model)


def forecast_residual_drift(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Number, mean and spread of the champion forecaster's test residuals per station and week, to see it going stale."""
    chunks = chunks_by_split(spark, tables_dir)
    _, model = champion_forecaster(spark, tables_dir, store_root, chunks)
    return drift_by_week(hourly_residuals(chunks, ["station"], model, W, P), ["station"])


def forecast_stations(history: DataFrame, uri: str, model: served.Artifact, log: str | None = None) -> DataFrame:
    """The next 24 hours of every station, from its last 72 stored ones.

    ``history`` has one row per station and hour.  Each station's forecast is
    logged with its inputs and model, at ``log`` or in the session's log, once
    for each newest hour and model.
    """
    spark = history.sparkSession
    inputs = timeseries.latest_hours(history, ["station"], "tmp", W).withColumnRenamed("values", "inputs")
    ready = inputs.withColumns({"model_uri": F.lit(uri), "error": F.lit(None).cast("string")})
    made = served.predict(ready, [{uri: model}], "inputs", "forecast").drop("error")
    kept = spark.read.parquet(write_snapshot(made, f"{fresh_dir(spark, 'scored')}/stations"))
    append_log(kept, log or f"{work_dir(spark, 'forecast_log')}/log", ["station", "newest", "model_uri"])
    hours = kept.select("station", "newest", F.posexplode("forecast").alias("step", "forecast"))
    return hours.select("station", F.timestamp_add("HOUR", F.col("step") + 1, F.col("newest")).alias("time"), "forecast")


def station_forecast(spark: SparkSession, tables_dir: str, store_root: str | None = None, log: str | None = None) -> DataFrame:
    """The scheduled forecast: the next 24 hours of every station beside what was fetched for them since."""
    uri, model = champion_forecaster(spark, tables_dir, store_root)
    made = forecast_stations(weather.weather_history_clean(spark, tables_dir), uri, model, log)
    fetched = weather.weather_pages_flatten(spark, tables_dir).select("station", "time", F.col("tmp").alias("observed"))
    return made.join(fetched, ["station", "time"], "left")
