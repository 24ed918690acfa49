"""Run history and trial reports: long views, selection and search replays.

Runs carry ``params`` (map of strings) and ``metrics`` (map of doubles).  A run
or report is *usable* for a metric when the map holds it with a value that is
not NaN; 0.0 is a real score.  Lower is better everywhere.  Ties always go to
a deterministic key so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import NUMBER_PATTERN, strip

RUN_STATUS_FINISHED = "FINISHED"
RUN_STATUS_FAILED = "FAILED"


def metric_value(metric: str | Column, col: str = "metrics") -> Column:
    """The metric's value, NULL when absent or NaN."""
    key = F.lit(metric) if isinstance(metric, str) else metric
    v = F.col(col)[key]
    return F.when(~F.isnan(v), v)


def metrics_long(runs: DataFrame) -> DataFrame:
    """One row per run and logged parameter or metric (kind 'param' or 'metric')."""
    params = runs.select(
        "run_id", "experiment", F.explode("params").alias("name", "text_value")
    ).select(
        "run_id", "experiment", F.lit("param").alias("kind"), "name", "text_value",
        F.lit(None).cast("double").alias("number"),
    )
    metrics = runs.select(
        "run_id", "experiment", F.explode("metrics").alias("name", "number")
    ).select(
        "run_id", "experiment", F.lit("metric").alias("kind"), "name",
        F.lit(None).cast("string").alias("text_value"), "number",
    )
    return params.unionByName(metrics)


def best_run(runs: DataFrame, metric: str | Column = "mae", group: str = "experiment") -> DataFrame:
    """The lowest-scoring usable run per group; equal scores go to the smallest run_id.

    ``metric`` may be a column, so each row can be scored by its own metric.
    """
    scored = runs.withColumn("_score", metric_value(metric)).where(F.col("_score").isNotNull())
    best = scored.groupBy(group).agg(
        F.min_by(F.struct("run_id", "model_uri", "_score"), F.struct("_score", "run_id")).alias("b"),
        F.count(F.lit(1)).alias("usable_runs"),
    )
    return best.select(
        group,
        F.col("b.run_id").alias("run_id"),
        F.col("b._score").alias("score"),
        "usable_runs",
        F.col("b.model_uri").alias("model_uri"),
    )


def last_reports(reports: DataFrame, metric: str) -> DataFrame:
    """Each trial's report with the largest step and that report's metric value."""
    last = reports.groupBy("experiment", "trial_id").agg(
        F.max_by(F.struct("step", metric_value(metric).alias("v")), "step").alias("r")
    )
    return last.select("experiment", "trial_id", F.col("r.step").alias("last_step"), F.col("r.v").alias("score"))


def best_trial_by_last_report(reports: DataFrame, metric: str = "loss") -> DataFrame:
    """Per experiment, the trial whose last report scores lowest (ties: smaller trial_id)."""
    last = last_reports(reports, metric).where(F.col("score").isNotNull())
    best = last.groupBy("experiment").agg(
        F.min_by(F.struct("trial_id", "last_step", "score"), F.struct("score", "trial_id")).alias("b")
    )
    return best.select(
        "experiment",
        F.col("b.trial_id").alias("trial_id"),
        F.col("b.last_step").alias("last_step"),
        F.col("b.score").alias("score"),
    )


def latest_run_with_param(runs: DataFrame, key: str = "knn_metric") -> DataFrame:
    """Per experiment, the newest run that logged parameter ``key`` (ties: largest run_id)."""
    cand = runs.where(F.map_contains_key("params", F.lit(key)))
    latest = cand.groupBy("experiment").agg(
        F.max_by(F.struct("run_id", "started_at", "model_uri"), F.struct("started_at", "run_id")).alias("r")
    )
    return latest.select(
        "experiment",
        F.col("r.run_id").alias("run_id"),
        F.col("r.started_at").alias("started_at"),
        F.col("r.model_uri").alias("model_uri"),
    )


def improvement_gate(
    runs: DataFrame, metric: str = "mae", bucket_format: str = "yyyy-MM-dd HH"
) -> DataFrame:
    """Mark usable runs that strictly beat every earlier run of their experiment.

    The running minimum is computed per (experiment, time bucket), and the
    minimum of all earlier buckets is carried in from a small window over
    bucket minima, so a large experiment is spread over many tasks.
    """
    scored = runs.select(
        "experiment", "run_id", "started_at", metric_value(metric).alias("score")
    ).where(F.col("score").isNotNull())
    # A text bucket of the wall-clock time sorts like the time itself.
    scored = scored.withColumn("_bucket", F.date_format("started_at", bucket_format))
    within = (
        Window.partitionBy("experiment", "_bucket").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    local = scored.withColumn("_local_min", F.min("score").over(within))
    mins = scored.groupBy("experiment", "_bucket").agg(F.min("score").alias("_bmin"))
    earlier = Window.partitionBy("experiment").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = mins.select("experiment", "_bucket", F.min("_bmin").over(earlier).alias("_carry"))
    out = local.join(carry, ["experiment", "_bucket"])
    prev = F.least("_local_min", "_carry")
    kept = prev.isNull() | (F.col("score") < prev)
    return out.select("experiment", "run_id", "started_at", "score", kept.alias("kept"))


FOLD_METRICS = ["train_mae", "val_mae", "train_mse", "val_mse"]


def fold_summary(runs: DataFrame, fold_param: str = "fold") -> DataFrame:
    """Per cross-validated trial: fold count, mean errors and the fold whose model is kept."""
    fr = runs.where(F.col("trial_id").isNotNull() & F.map_contains_key("params", F.lit(fold_param)))
    fold = F.col("params")[fold_param].try_cast("int")
    val = metric_value("val_mae")
    return fr.groupBy("experiment", "trial_id").agg(
        F.count(F.lit(1)).alias("folds"),
        *[F.avg(metric_value(m)).alias(m) for m in FOLD_METRICS],
        F.min_by(fold, F.when(val.isNotNull(), F.struct(val, fold))).alias("best_fold"),
    )


def learning_curve_summary(reports: DataFrame, metric: str = "mae", patience: int = 10) -> DataFrame:
    """Best value and step, last step, early-stopping step and final value per trial."""
    u = reports.select("experiment", "trial_id", "step", metric_value(metric).alias("v")).where(
        F.col("v").isNotNull()
    )
    upto = Window.partitionBy("experiment", "trial_id").orderBy("step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    u = u.withColumn("_best_step", F.min(F.struct("v", "step")).over(upto)["step"])
    stop = F.when(F.col("step") - F.col("_best_step") >= patience, F.col("step"))
    return u.groupBy("experiment", "trial_id").agg(
        F.min("v").alias("best_value"),
        F.min_by("step", F.struct("v", "step")).alias("best_step"),
        F.max("step").alias("last_step"),
        F.min(stop).alias("stop_step"),
        F.max_by("v", "step").alias("final_value"),
    )


def successive_halving(reports: DataFrame, metric: str = "loss", checkpoint: bool = True) -> DataFrame:
    """Replay successive halving over reports at steps 1, 2, 4, ...

    At each rung the candidates are the previous rung's kept trials that have a
    usable value at that step (every trial at rung 1); the best ceil(c/2) are
    kept, ties to the smaller trial_id.  The rung count is logarithmic in the
    largest step, and each rung's result is checkpointed to cut lineage.
    """
    step = F.col("step")
    vals = (
        reports.where((step > 0) & (F.expr("step & (step - 1)") == 0))
        .select("experiment", "trial_id", "step", metric_value(metric).alias("value"))
        .where(F.col("value").isNotNull())
        .dropDuplicates(["experiment", "trial_id", "step"])
    )
    if checkpoint:
        vals = vals.checkpoint()
    top = vals.agg(F.max("step")).first()[0]
    if top is None:
        return vals.select(
            "experiment", F.col("step").alias("rung"), "trial_id", "value", F.lit(True).alias("kept")
        ).limit(0)
    rungs = []
    s = 1
    while s <= top:
        rungs.append(s)
        s *= 2
    by_value = Window.partitionBy("experiment").orderBy("value", "trial_id")
    whole = Window.partitionBy("experiment")
    results = []
    survivors = None
    for s in rungs:
        cand = vals.where(F.col("step") == s)
        if survivors is not None:
            cand = cand.join(survivors, ["experiment", "trial_id"], "left_semi")
        ranked = cand.select(
            "experiment",
            F.lit(s).alias("rung"),
            "trial_id",
            "value",
            (F.row_number().over(by_value) <= F.ceil(F.count(F.lit(1)).over(whole) / 2)).alias("kept"),
        )
        if checkpoint:
            ranked = ranked.checkpoint()
        results.append(ranked)
        survivors = ranked.where("kept").select("experiment", "trial_id")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def experiment_summary(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """One overview row per experiment of the run log or the trial reports."""
    r = runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == RUN_STATUS_FINISHED).alias("finished"),
        F.count_if(F.col("status") == RUN_STATUS_FAILED).alias("failed"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
        F.count_distinct("experimenter").alias("experimenters"),
        F.min(metric_value("mae")).alias("best_mae"),
    )
    t = reports.groupBy("experiment").agg(
        F.count_distinct("trial_id").alias("trials"),
        F.count_distinct("trial_id", "step").alias("reports"),
        F.max("step").alias("max_step"),
    )
    j = r.join(t, "experiment", "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "experiment",
        F.coalesce("runs", zero).alias("runs"),
        F.coalesce("finished", zero).alias("finished"),
        F.coalesce("failed", zero).alias("failed"),
        "first_started",
        "last_started",
        F.coalesce("experimenters", zero).alias("experimenters"),
        "best_mae",
        F.coalesce("trials", zero).alias("trials"),
        F.coalesce("reports", zero).alias("reports"),
        "max_step",
    )


def top_k_runs(runs: DataFrame, k: int = 3, metric: str = "mae") -> DataFrame:
    """The k usable runs with the lowest values per experiment, ranked 1..k.

    ``row_number() <= k`` lets Spark cut each group to k rows before the shuffle.
    """
    scored = runs.select("experiment", "run_id", metric_value(metric).alias("score")).where(
        F.col("score").isNotNull()
    )
    w = Window.partitionBy("experiment").orderBy("score", "run_id")
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("experiment", "rank", "run_id", "score")


def param_effects(runs: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Spearman rank correlation of each numeric parameter with each metric, over an experiment's trials.

    Only parameters tried with at least two values are listed.  ``effect`` is
    NULL when all values of the metric are equal.
    """
    text = strip(F.col("text"))
    trials = (
        runs.where(F.col("trial_id").isNotNull())
        .select("experiment", "metrics", F.explode("params").alias("param", "text"))
        .withColumn("x", F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))
        .where(F.abs("x") < float("inf"))
        .select("experiment", "param", "x", F.explode("metrics").alias("metric", "y"))
        .where(F.col("y").isNotNull() & ~F.isnan("y"))
    )
    grp = ["experiment", "param", "metric"]
    # Names repeat so much that shuffled rows look small, though sorting them isn't.  So their number, not their size, gives the tasks.
    rows = runs.agg(F.sum(F.size("params") * F.size("metrics"))).first()[0] or 0
    trials = trials.repartition(rows // rows_per_task + 1, *grp)

    def mean_rank(c: str) -> Column:
        ties = F.count("*").over(Window.partitionBy(*grp, c))
        return F.rank().over(Window.partitionBy(*grp).orderBy(c)) + (ties - 1) / 2

    ranked = trials.select(*grp, "x", mean_rank("x").alias("rx"), mean_rank("y").alias("ry"))
    spread = F.nullif(F.stddev_pop("rx") * F.stddev_pop("ry"), F.lit(0.0))
    effect = F.covar_pop("rx", "ry") / spread
    out = ranked.groupBy(*grp).agg(
        F.count("*").alias("runs"),
        F.when(effect.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), effect))).alias("effect"),
        F.min("x").alias("_least"),
        F.max("x").alias("_most"),
    )
    return out.where("_least < _most").drop("_least", "_most")
