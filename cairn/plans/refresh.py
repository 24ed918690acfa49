"""Whole jobs: forecast, tabular and digit refreshes.

Each job composes the operators end to end and writes its state changes as
new snapshots (history, run log, models, registry) under the session's work
folder; the input tables are never modified.  Each returns a one-row summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import registry, runs as run_ops, timeseries, weather
from cairn.plans import digit_models, forecast, insurance_models
from cairn.plans import weather as weather_plans
from cairn.sources import runlog
from cairn.sources.tables import fresh_dir, read_table, work_dir
from cairn.streaming import jobs

SUMMARY_SCHEMA = (
    "job string, experiment string, run_id string, model_uri string, metric string, score double, "
    "improved boolean, action string, detail string"
)


def improved_over_history(runs: DataFrame, experiment: str, metric: str, score: float) -> bool:
    """True when ``score`` strictly beats every earlier usable run of the experiment (or none exists)."""
    prev = runs.where(F.col("experiment") == experiment).agg(F.min(run_ops.metric_value(metric))).first()[0]
    return prev is None or score < prev


def promote(
    spark: SparkSession, champions: DataFrame, experiment: str, rec: dict, metric: str, score: float, model_type: str
) -> tuple[str, str]:
    """Compare the new run with the production champion and write the next registry snapshot."""
    new_run = spark.createDataFrame(
        [(experiment, rec["run_id"], {metric: float(score)}, rec["model_uri"])],
        "experiment string, run_id string, metrics map<string,double>, model_uri string",
    )
    decisions = registry.promotion_decisions(new_run, champions, default_metric=metric)
    action = decisions.first().action
    path = fresh_dir(spark, "registry") + "/champions"
    registry.promoted_registry(champions, decisions, model_type, dt.datetime.now().replace(microsecond=0)).write.parquet(
        path
    )
    return action, path


def forecast_refresh(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Ingest new pages behind the drift gate, append, rebuild windows, refit, score and promote.

    Stops after the ingest, with action 'stop', when no row was accepted: there
    were no new ones, or the batch has drifted.
    """
    obs = read_table(spark, tables_dir, "weather_obs")
    ingest_dir = fresh_dir(spark, "streams", "forecast_refresh")
    jobs.weather_ingest(spark, weather_plans.source_path(tables_dir, "weather_pages"), obs, ingest_dir, threshold)
    appended = jobs.ingest_appended(spark, ingest_dir)
    n_new = appended.count()
    if not n_new:
        set_aside = jobs.ingest_quarantine(spark, ingest_dir).groupBy("reason").count().orderBy("reason").collect()
        why = ", ".join(f"{r['count']} rows {r['reason']}" for r in set_aside) or "no new rows"
        stopped = ("forecast_refresh", forecast.EXPERIMENT, None, None, "mae", None, False, "stop", why)
        return spark.createDataFrame([stopped], SUMMARY_SCHEMA)
    history_path = fresh_dir(spark, "history") + "/weather_obs"
    new_rows = appended.select(*obs.columns)
    obs.unionByName(new_rows).withColumn("day", F.to_date("time")).hint("rebalance", "day").write.partitionBy("day").parquet(history_path)
    history = spark.read.parquet(history_path).drop("day")
    grid = timeseries.hourly_fill(weather.clean_history(history), ["station"], weather.FEATURES)
    chunks = weather_plans.forecast_chunks(grid)
    model, _, _ = forecast.fit_shared(chunks)
    metrics = forecast.test_metrics(chunks, model).agg(
        (F.sum(F.col("test_mae") * F.col("test_windows")) / F.sum("test_windows")).alias("mae")
    ).first()
    score = float(metrics.mae)
    rec = forecast.save_and_log(spark, model, {"mae": score})
    runs = read_table(spark, tables_dir, "runs")
    improved = improved_over_history(runs, forecast.EXPERIMENT, "mae", score)
    action, reg = "keep", ""
    if improved:
        action, reg = promote(spark, read_table(spark, tables_dir, "champions"), forecast.EXPERIMENT, rec, "mae", score, "ridge")
    return spark.createDataFrame(
        [("forecast_refresh", forecast.EXPERIMENT, rec["run_id"], rec["model_uri"], "mae", score, improved, action,
          f"appended={n_new} history={history_path} registry={reg}")],
        SUMMARY_SCHEMA,
    )


def insurance_refresh(spark: SparkSession, tables_dir: str, trials: int = 4) -> DataFrame:
    """Scan, clean, split, encode and scale, tune boosted trees, gate on improvement and promote."""
    found = insurance_models.insurance_search(spark, tables_dir, trials)
    best = found.where("best").first()
    rec = {"run_id": best.run_id, "model_uri": best.model_uri}
    runs = read_table(spark, tables_dir, "runs")
    improved = improved_over_history(runs, insurance_models.EXPERIMENT, "mae", best.mae)
    action, reg = "keep", ""
    if improved:
        action, reg = promote(
            spark, read_table(spark, tables_dir, "champions"), insurance_models.EXPERIMENT, rec, "mae", best.mae, "gbt"
        )
    return spark.createDataFrame(
        [("insurance_refresh", insurance_models.EXPERIMENT, best.run_id, best.model_uri, "mae", float(best.mae),
          improved, action, f"trials={trials} registry={reg}")],
        SUMMARY_SCHEMA,
    )


def digit_refresh(spark: SparkSession, tables_dir: str, trials: int = 4) -> DataFrame:
    """Load the pinned version, tune, pick the best trial by its last report, gate, rebuild neighbours, promote."""
    reports = digit_models.digit_search(spark, tables_dir, trials)
    as_reports = reports.select(
        F.lit(digit_models.EXPERIMENT).alias("experiment"), "trial_id", F.col("rung").alias("step"),
        F.create_map(F.lit("loss"), F.col("loss")).alias("metrics"),
    )
    best = run_ops.best_trial_by_last_report(as_reports, "loss").first()
    cfg = reports.where(F.col("trial_id") == best.trial_id).first()
    train = digit_models.normalized_split(spark, tables_dir, "train")
    valid = digit_models.normalized_split(spark, tables_dir, "valid")
    model = digit_models.fit_classifier(train, cfg.l1, seed=cfg.seed)
    from cairn.models import digits as dm

    _, metrics = dm.validation_metrics(model, valid)
    runs = read_table(spark, tables_dir, "runs")
    improved = improved_over_history(runs, digit_models.EXPERIMENT, "loss", metrics["loss"])
    table = digit_models.neighbour_table(model, train) if improved else None
    rec = digit_models.save_classifier(
        spark, model, table, digit_models.EXPERIMENT, {"l1": cfg.l1, "trial": best.trial_id}, metrics
    )
    action, reg = "keep", ""
    if improved:
        action, reg = promote(
            spark, read_table(spark, tables_dir, "champions"), digit_models.EXPERIMENT, rec, "loss", metrics["loss"], "mlp"
        )
    return spark.createDataFrame(
        [("digit_refresh", digit_models.EXPERIMENT, rec["run_id"], rec["model_uri"], "loss", float(metrics["loss"]),
          improved, action, f"best_trial={best.trial_id} neighbours={'rebuilt' if improved else 'kept'} registry={reg}")],
        SUMMARY_SCHEMA,
    )
