"""Run-history, registry and staging queries over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import registry, runs as run_ops
from cairn.sources import io
from cairn.sources.state import State, state_of
from cairn.sources.tables import fresh_dir, read_table, work_dir

# The tables that promotion, retention and finalisation change.
REGISTRY_TABLES = ("champions", "staged_trials", "model_metadata")


def registry_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> State:
    """The registry and staging area kept at ``root``, or new ones that start as the given tables."""
    root = root or fresh_dir(spark, "registry")
    return state_of(spark, root, {t: f"{tables_dir.rstrip('/')}/{t}.parquet" for t in REGISTRY_TABLES})


def run_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log in long form: one row per run and logged parameter or metric."""
    return run_ops.metrics_long(read_table(spark, tables_dir, "runs"))


def best_run(spark: SparkSession, tables_dir: str, metric: str = "mae") -> DataFrame:
    """The best usable run of every experiment by ``metric``."""
    return run_ops.best_run(read_table(spark, tables_dir, "runs"), metric)


def best_trial_last_report(spark: SparkSession, tables_dir: str, metric: str = "loss") -> DataFrame:
    """Each experiment's best trial judged by its last report."""
    return run_ops.best_trial_by_last_report(read_table(spark, tables_dir, "trial_reports"), metric)


def latest_run_with_param(spark: SparkSession, tables_dir: str, key: str = "knn_metric") -> DataFrame:
    """The newest run per experiment that logged ``key``: the current neighbour index."""
    return run_ops.latest_run_with_param(read_table(spark, tables_dir, "runs"), key)


def improvement_gate(spark: SparkSession, tables_dir: str, metric: str = "mae") -> DataFrame:
    """Runs, in time order, whose model would be kept because they beat every earlier run."""
    return run_ops.improvement_gate(read_table(spark, tables_dir, "runs"), metric)


def fold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fold errors and the kept fold of every cross-validated trial."""
    return run_ops.fold_summary(read_table(spark, tables_dir, "runs"))


def learning_curve_summary(
    spark: SparkSession, tables_dir: str, metric: str = "mae", patience: int = 10
) -> DataFrame:
    """Best value, reached step and early-stopping step of every trial's learning curve."""
    return run_ops.learning_curve_summary(read_table(spark, tables_dir, "trial_reports"), metric, patience)


def successive_halving(spark: SparkSession, tables_dir: str, metric: str = "loss") -> DataFrame:
    """Replay of successive halving over the trial reports."""
    work_dir(spark)
    return run_ops.successive_halving(read_table(spark, tables_dir, "trial_reports"), metric)


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per experiment from runs and trial reports."""
    return run_ops.experiment_summary(
        read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "trial_reports")
    )


def staged_top_k(spark: SparkSession, tables_dir: str, k: int = 3, state: State | None = None) -> DataFrame:
    """Prune the staging area to the best k trials of each experiment, and return those.

    Trials without a validation error can't be ranked and stay.
    """
    state = state or registry_state(spark, tables_dir)
    staged = state.read("staged_trials")
    kept = registry.staged_top_k(staged, k)

    def prune(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        now = tables["staged_trials"]
        left = registry.pruned_staging(now, k)
        return {"staged_trials": left} if left.count() < now.count() else {}

    state.change(prune)
    return kept


def checkpoint_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and save time recovered from staged checkpoint names, ranked numerically."""
    return registry.checkpoint_metrics(read_table(spark, tables_dir, "staged_trials"))


def experiment_finalize(
    spark: SparkSession, tables_dir: str, state: State | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Move each staged experiment's best trial to the stored records, purge its staged rows, and return the decisions.

    Records and staging area change together, so no experiment is ever missing
    from both.
    """
    state = state or registry_state(spark, tables_dir)
    decisions = registry.finalize_decisions(state.read("staged_trials"), state.read("model_metadata"))

    def finalize(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        staged, metadata = tables["staged_trials"], tables["model_metadata"]
        decided = registry.finalize_decisions(staged, metadata)
        if decided.isEmpty():
            return {}
        changes = registry.metadata_changes(decided, now or dt.datetime.now())
        keys = ["experiment_name"]
        return {
            "model_metadata": io.upsert(metadata, changes, keys, [c for c in metadata.columns if c not in keys]),
            "staged_trials": io.purge(staged, decided, keys),
        }

    state.change(finalize)
    return decisions.drop("b")


def champion_promotion(
    spark: SparkSession,
    tables_dir: str,
    strict: bool = False,
    default_metric: str = "mae",
    state: State | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Promote every experiment's best run that beats its champion, and return the decisions."""
    state = state or registry_state(spark, tables_dir)
    runs = read_table(spark, tables_dir, "runs")
    decisions = registry.promotion_decisions(runs, state.read("champions"), strict, default_metric)

    def promote(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        champions = tables["champions"]
        decided = registry.promotion_decisions(runs, champions, strict, default_metric)
        after = registry.promoted_registry(champions, decided, now=now or dt.datetime.now())
        return {} if after.subtract(champions).isEmpty() else {"champions": after}

    state.change(promote)
    return decisions


def distinct_requests(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """One row per request_id; repeated deliveries are exact copies."""
    req = read_table(spark, tables_dir, "score_requests")
    names = cols or ("request_id", "received_at", "endpoint", "model_name", "payload")
    others = [c for c in names if c != "request_id"]
    return req.groupBy("request_id").agg(*[F.first(c).alias(c) for c in others])


def champion_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's model name, or its endpoint's default, resolved to the production champion."""
    req = distinct_requests(spark, tables_dir, "request_id", "endpoint", "model_name")
    out = registry.resolve_models(req, read_table(spark, tables_dir, "champions"))
    return out.select("request_id", "model_name", "run_id", "model_uri", "error")


def champion_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which run of each experiment was live when, and how many scoring requests came in meanwhile."""
    champions = read_table(spark, tables_dir, "champions")
    req = distinct_requests(spark, tables_dir, "request_id", "endpoint", "model_name", "received_at")
    named = req.select(
        F.coalesce("model_name", registry.default_model_name(F.col("endpoint"))).alias("model_name"), "received_at"
    )
    return registry.champion_timeline(read_table(spark, tables_dir, "runs"), champions, named)


def search_param_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly, and in which direction, each hyperparameter of a search moved each metric."""
    return run_ops.param_effects(read_table(spark, tables_dir, "runs"))


def staged_checkpoint_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoints of experiments that have neither a staged nor a finalised record."""
    return registry.orphaned_checkpoints(
        read_table(spark, tables_dir, "staged_trials"),
        read_table(spark, tables_dir, "checkpoint_files"),
        read_table(spark, tables_dir, "model_metadata"),
    )
