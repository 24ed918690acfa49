"""Model registry and staging area: promotion, resolution, retention and finalisation.

The registry holds one row per (model_name, alias).  Updates never modify a
table in place: each operator returns the decision rows and, where the job
changes state, the full next snapshot, which the caller writes to a new path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.runs import best_run, metric_value

PRODUCTION = "production"

# Model served by each endpoint when a request names none.
ENDPOINT_DEFAULT_MODEL = {
    "insurance": "insurance_main",
    "temperature": "forecast_main",
    "digits": "digits_main",
}

# Staged checkpoint name: '<mae>_<mse>_<experiment>_<yyMMdd>_<HHmmss>'.
CHECKPOINT_PATTERN = r"^(\d+\.\d{3})_(\d+\.\d{3})_(.+)_(\d{6})_(\d{6})$"


def production_rows(champions: DataFrame) -> DataFrame:
    """The production champion per model name; registry copies collapse to one row.

    The registry has one row per model and alias, so it is small next to the
    tables it is joined with.
    """
    return champions.where(F.col("alias") == PRODUCTION).dropDuplicates(["model_name"])


def production_uris(champions: DataFrame) -> list[str]:
    """Artifact URIs of all production champions."""
    return [r[0] for r in production_rows(champions).select("model_uri").distinct().orderBy("model_uri").toLocalIterator()]


def default_model_name(endpoint: Column, defaults: dict[str, str] = ENDPOINT_DEFAULT_MODEL) -> Column:
    expr = None
    for ep, name in defaults.items():
        expr = F.when(endpoint == ep, F.lit(name)) if expr is None else expr.when(endpoint == ep, F.lit(name))
    return expr


def resolve_models(requests: DataFrame, champions: DataFrame, defaults=ENDPOINT_DEFAULT_MODEL) -> DataFrame:
    """Attach model_name (or the endpoint default), run_id, model_uri and error to requests.

    ``error`` is 'unknown_model' when no production champion has that name.
    """
    prod = production_rows(champions).select(
        "model_name", F.col("run_id").alias("_run_id"), F.col("model_uri").alias("_model_uri")
    )
    named = requests.withColumn(
        "model_name", F.coalesce(F.col("model_name"), default_model_name(F.col("endpoint"), defaults))
    )
    j = named.join(prod, "model_name", "left")
    return j.withColumn("error", F.when(F.col("_run_id").isNull(), F.lit("unknown_model"))).withColumnRenamed(
        "_run_id", "run_id"
    ).withColumnRenamed("_model_uri", "model_uri")


def with_champion_metric(runs: DataFrame, champions: DataFrame, default_metric: str = "mae") -> DataFrame:
    """Runs with ``_m``, the metric their experiment's production champion is judged by."""
    metric = production_rows(champions).select(F.col("model_name").alias("experiment"), F.col("metric").alias("_metric"))
    return runs.join(metric, "experiment", "left").withColumn("_m", F.coalesce("_metric", F.lit(default_metric)))


def champion_timeline(
    runs: DataFrame, champions: DataFrame, requests: DataFrame, default_metric: str = "mae"
) -> DataFrame:
    """The runs that promotion would have made live, in time order, with the requests each one served.

    A run is promoted when no earlier usable run of its experiment scores
    lower.  The best score of earlier days is carried into each day, so a long
    experiment is not ranked in one piece.  ``requests`` has one row per request
    with its resolved ``model_name``.
    """
    scored = with_champion_metric(runs, champions, default_metric).select(
        "experiment", "run_id", "started_at", F.to_date("started_at").alias("_day"), metric_value(F.col("_m")).alias("score")
    ).where(F.col("score").isNotNull())
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    days = scored.groupBy("experiment", "_day").agg(F.min("score").alias("_low"))
    carried = F.min("_low").over(before(Window.partitionBy("experiment").orderBy("_day")))
    days = days.select("experiment", "_day", carried.alias("_carried"))
    today = F.min("score").over(before(Window.partitionBy("experiment", "_day").orderBy("started_at", "run_id")))
    lowest = F.least("_carried", today)
    live = scored.join(days, ["experiment", "_day"]).withColumn("_lowest", lowest).where(
        F.col("_lowest").isNull() | (F.col("score") <= F.col("_lowest"))
    )
    order = Window.partitionBy("experiment").orderBy("started_at", "run_id")
    live = live.select(
        "experiment", "run_id", "score", F.col("started_at").alias("live_from"), F.lead("started_at").over(order).alias("live_to")
    )
    arrivals = requests.groupBy(F.col("model_name").alias("experiment"), "received_at").agg(F.count("*").alias("_n"))
    served = live.join(arrivals, "experiment").where(
        (F.col("received_at") >= F.col("live_from")) & (F.col("live_to").isNull() | (F.col("received_at") < F.col("live_to")))
    )
    counts = served.groupBy("run_id").agg(F.sum("_n").alias("requests"))
    return live.join(counts, "run_id", "left").select(
        "experiment", "run_id", "score", "live_from", "live_to", F.coalesce("requests", F.lit(0)).alias("requests")
    )


def promotion_decisions(
    runs: DataFrame, champions: DataFrame, strict: bool = False, default_metric: str = "mae"
) -> DataFrame:
    """Compare each experiment's best run with its production champion.

    The metric is the champion's when one exists, else ``default_metric``.
    action: 'insert' without a champion; 'update' when the stored score is
    >= the challenger's (> when ``strict``); else 'keep'.  The run, score and
    artifact columns describe the production champion after the decision.
    """
    prod = production_rows(champions).select(
        F.col("model_name").alias("experiment"),
        F.col("run_id").alias("_stored_run"),
        F.col("metric_score").alias("_stored_score"),
        F.col("model_uri").alias("_stored_uri"),
    )
    scored = with_champion_metric(runs, champions, default_metric)
    best = best_run(scored, F.col("_m")).join(
        scored.select("experiment", "_m").dropDuplicates(["experiment"]), "experiment"
    )
    j = best.join(prod, "experiment", "left")
    better = (F.col("_stored_score") > F.col("score")) if strict else (F.col("_stored_score") >= F.col("score"))
    action = F.when(F.col("_stored_run").isNull(), F.lit("insert")).when(better, F.lit("update")).otherwise(F.lit("keep"))
    j = j.withColumn("action", action)
    take = F.col("action") != "keep"
    return j.select(
        F.col("experiment").alias("model_name"),
        "action",
        F.col("_m").alias("metric"),
        F.when(take, F.col("run_id")).otherwise(F.col("_stored_run")).alias("run_id"),
        F.when(take, F.col("score")).otherwise(F.col("_stored_score")).alias("metric_score"),
        F.when(take, F.col("model_uri")).otherwise(F.col("_stored_uri")).alias("model_uri"),
    )


def promoted_registry(
    champions: DataFrame, decisions: DataFrame, model_type: str = "unknown", now: dt.datetime | None = None
) -> DataFrame:
    """The next registry snapshot after applying promotion decisions.

    Only production rows of inserted or updated models change; other aliases
    stay.  A production row that already points at the chosen run is kept as
    it is, so applying the same decisions twice changes nothing.
    """
    now = now or dt.datetime(1970, 1, 1)
    changed = decisions.where(F.col("action") != "keep")
    old = champions.dropDuplicates(["model_name", "alias"])
    cols = old.columns
    prod_old = old.where(F.col("alias") == PRODUCTION)
    new_rows = changed.join(
        prod_old.select(
            "model_name",
            F.col("run_id").alias("_old_run"),
            F.col("model_type").alias("_old_type"),
            F.col("updated_at").alias("_old_at"),
        ),
        "model_name",
        "left",
    ).select(
        "model_name",
        F.lit(PRODUCTION).alias("alias"),
        "run_id",
        F.coalesce(F.col("_old_type"), F.lit(model_type)).alias("model_type"),
        "metric",
        "metric_score",
        "model_uri",
        F.when(F.col("_old_run") == F.col("run_id"), F.col("_old_at"))
        .otherwise(F.lit(now).cast("timestamp_ntz"))
        .alias("updated_at"),
    )
    untouched = old.join(
        changed.select("model_name").withColumn("alias", F.lit(PRODUCTION)), ["model_name", "alias"], "left_anti"
    )
    return untouched.select(*cols).unionByName(new_rows.select(*cols))


def staged_top_k(staged: DataFrame, k: int = 3) -> DataFrame:
    """The best k staged trials per experiment by val_mae (ties: smaller id), ranked 1..k."""
    w = Window.partitionBy("experiment_name").orderBy("val_mae", "id")
    ranked = staged.where(F.col("val_mae").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("experiment_name", "id", "val_mae", "rank")


def pruned_staging(staged: DataFrame, k: int = 3) -> DataFrame:
    """The staging area after retention: kept trials plus rows without val_mae."""
    kept = staged_top_k(staged, k).select("id")
    return staged.join(kept, "id", "left_semi").unionByName(staged.where(F.col("val_mae").isNull()))


def checkpoint_parts(name: Column) -> Column:
    """(mae, mse, experiment, saved_at) read from a checkpoint name, NULL when it has another form."""
    part = lambda i: F.regexp_extract(name, CHECKPOINT_PATTERN, i)
    day, clock = part(4), part(5)
    stamp = F.concat(
        F.lit("20"), day.substr(1, 2), F.lit("-"), day.substr(3, 2), F.lit("-"), day.substr(5, 2),
        F.lit(" "), clock.substr(1, 2), F.lit(":"), clock.substr(3, 2), F.lit(":"), clock.substr(5, 2),
    )
    saved = F.when(name.rlike(CHECKPOINT_PATTERN), stamp.try_cast("timestamp_ntz"))
    parts = F.struct(
        part(1).try_cast("double").alias("mae"),
        part(2).try_cast("double").alias("mse"),
        part(3).alias("experiment"),
        saved.alias("saved_at"),
    )
    return F.when(saved.isNotNull(), parts)


def checkpoint_metrics(staged: DataFrame) -> DataFrame:
    """Metrics, experiment and save time parsed from checkpoint names, ranked by mae."""
    read = staged.select("id", checkpoint_parts(F.col("checkpoint")).alias("_parts"))
    parsed = read.where(F.col("_parts").isNotNull()).select("id", F.lit(True).alias("parsed"), "_parts.*")
    w = Window.partitionBy("experiment").orderBy("mae", "id")
    others = read.where(F.col("_parts").isNull()).select("id", F.lit(False).alias("parsed"))
    return parsed.withColumn("rank", F.row_number().over(w)).unionByName(others, allowMissingColumns=True)


def orphaned_checkpoints(staged: DataFrame, files: DataFrame, metadata: DataFrame) -> DataFrame:
    """Staged trials and stored files whose checkpoint names an experiment without any record.

    A file that no staged trial holds has a NULL id.
    """
    trials = staged.where(F.col("checkpoint").isNotNull()).select("id", "checkpoint")
    stored = files.groupBy(F.col("name").alias("checkpoint")).agg(F.max("size_bytes").alias("size_bytes"))
    known = staged.select("experiment_name").union(metadata.select("experiment_name")).distinct()
    named = trials.join(stored, "checkpoint", "full_outer").withColumn("_parts", checkpoint_parts(F.col("checkpoint")))
    found = named.where(F.col("_parts").isNotNull()).select(
        "checkpoint", "id", F.col("_parts.experiment").alias("experiment"), F.col("_parts.saved_at").alias("saved_at"), "size_bytes"
    )
    return found.join(known, found["experiment"] == known["experiment_name"], "left_anti")


def finalize_decisions(staged: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per experiment with a scored staged trial: insert, strictly improve, or keep.

    ``val_mae`` is the stored value after the decision and ``purged`` the
    number of the experiment's staged rows that finalisation removes.
    """
    best = staged.where(F.col("val_mae").isNotNull()).groupBy("experiment_name").agg(
        F.min_by(F.struct(*[F.col(c) for c in staged.columns]), F.struct("val_mae", "id")).alias("b")
    )
    purged = staged.groupBy("experiment_name").agg(F.count(F.lit(1)).alias("purged"))
    stored = metadata.select("experiment_name", F.col("val_mae").alias("_stored"))
    j = best.join(purged, "experiment_name").join(stored, "experiment_name", "left")
    action = (
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(F.col("_stored") > F.col("b.val_mae"), F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    j = j.withColumn("action", action)
    return j.select(
        "experiment_name",
        "action",
        F.col("b.id").alias("staged_id"),
        F.when(F.col("action") == "keep", F.col("_stored")).otherwise(F.col("b.val_mae")).alias("val_mae"),
        "purged",
        "b",
    )


def metadata_changes(decisions: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The metadata rows of inserted and improved experiments, from their best staged row."""
    now = now or dt.datetime(1970, 1, 1)
    return decisions.where(F.col("action") != "keep").select(
        "experiment_name",
        F.col("b.model_name").alias("model_core_name"),
        *[F.col(f"b.{c}").alias(c) for c in ("experimenter", "version", "train_mae", "val_mae", "train_mse", "val_mse")],
        F.lit(now).cast("timestamp").alias("created_at"),
    )
