"""Digit classifier jobs: fit, embeddings, search with successive halving, and classify-and-explain."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.models import digits as dm
from cairn.models.search import Choice, draw_trials
from cairn.models.store import ModelStore
from cairn.models.tabular import gathered
from cairn.operators import digits as dops
from cairn.operators import neighbors, registry, validation
from cairn.plans import digits as dplans
from cairn.sources import runlog
from cairn.sources.io import saved
from cairn.sources.predictionlog import logged
from cairn.sources.tables import path_exists, read_table, work_dir

EXPERIMENT = "digits_main"
CLASSIFIER_DIR = "classifier"
NEIGHBOURS_DIR = "neighbours"
# Names the URI whose neighbour table a model shares.
SHARED_DIR = "neighbours_of"

SEARCH_SPACE = {"l1": Choice((128, 256)), "seed": Choice((1, 2, 3, 4, 5, 6, 7, 8))}


def normalized_split(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    """Valid images of one split with their normalised pixels, saved once, since every pass of a fit reads them."""
    v = saved(dplans.version_split(spark, tables_dir, split))
    return v.select("image_id", "label", "pixels", dops.normalized().alias("normalized"))


def fit_classifier(train: DataFrame, l1: int = 128, max_iter: int = 100, seed: int = 42, initial=None):
    """The perceptron fitted on normalised images.

    In every iteration each partition gives a gradient as large as the model.
    Spark writes them to disk to add them up, unless there are five or fewer, so
    images are gathered in few partitions.
    """
    rows = gathered(train, rows_per_task=50_000, least=5)
    return dm.classifier(l1, max_iter, seed, initial=initial).fit(dm.training_frame(rows))


def save_classifier(spark: SparkSession, model, neighbours: DataFrame | None, experiment: str, params, metrics, trial_id=None):
    rec = runlog.run_record(experiment, params, metrics, trial_id=trial_id)
    uri = f"runs:/{rec['run_id']}/model"
    base = ModelStore(work_dir(spark, "models")).path_for(uri)
    model.write().overwrite().save(f"{base}/{CLASSIFIER_DIR}")
    if neighbours is not None:
        neighbours.write.mode("overwrite").parquet(f"{base}/{NEIGHBOURS_DIR}")
    rec["model_uri"] = uri
    runlog.log_runs(spark, [rec], work_dir(spark, "runlog"))
    return rec


def digit_classifier_fit(spark: SparkSession, tables_dir: str, l1: int = 128, max_iter: int = 100) -> DataFrame:
    """Train the ten-class perceptron on the pinned version and report per-class validation accuracy.

    Loss, accuracy and per-class percentages are logged as a run and the
    model is saved under its model URI.
    """
    train = normalized_split(spark, tables_dir, "train")
    valid = normalized_split(spark, tables_dir, "valid")
    model = fit_classifier(train, l1, max_iter)
    per_class, metrics = dm.validation_metrics(model, valid)
    save_classifier(spark, model, None, EXPERIMENT, {"l1": l1, "max_iter": max_iter}, metrics)
    return per_class.select("label", "images", "acc_percentage")


def neighbour_table(model, train: DataFrame) -> DataFrame:
    """Explanation vectors of the training images: (image_id, label, vec)."""
    return train.select("image_id", "label", dm.embedding_column(model).alias("vec"))


def digit_embeddings(spark: SparkSession, tables_dir: str, l1: int = 128, max_iter: int = 100) -> DataFrame:
    """74-value explanation vectors of every valid training image, stored as the model's neighbour table."""
    train = normalized_split(spark, tables_dir, "train")
    model = fit_classifier(train, l1, max_iter)
    table = neighbour_table(model, train)
    rec = save_classifier(spark, model, table, EXPERIMENT, {"l1": l1, "max_iter": max_iter, "neighbours": "embedding"}, {})
    base = ModelStore(work_dir(spark, "models")).path_for(rec["model_uri"])
    return spark.read.parquet(f"{base}/{NEIGHBOURS_DIR}")


def digit_search(
    spark: SparkSession, tables_dir: str, trials: int = 4, max_budget: int = 32, seed: int = 42
) -> DataFrame:
    """Search over the hidden width with successive halving of trials.

    Trials train for 1, 2, 4, ... budget units of L-BFGS iterations; after each
    rung the better half by validation loss continues from its own weights,
    the rest stop.  Every rung of every trial is logged as a run; the output is
    one report per (trial, rung) with its kept flag.
    """
    train = normalized_split(spark, tables_dir, "train").persist()
    valid = normalized_split(spark, tables_dir, "valid").persist()
    table = draw_trials(spark, SEARCH_SPACE, trials, seed).collect()
    alive = {int(t.trial_id): {"l1": int(t.l1), "seed": int(t.seed), "weights": None, "iters": 0} for t in table}
    rows = []
    budget = 1
    while alive and budget <= max_budget:
        scores = []
        for tid, st in sorted(alive.items()):
            extra = budget - st["iters"]
            model = fit_classifier(train, st["l1"], max(extra, 1), st["seed"], initial=st["weights"])
            st["weights"], st["iters"] = model.weights, budget
            _, metrics = dm.validation_metrics(model, valid)
            rec = runlog.run_record(
                f"{EXPERIMENT}_search", {"l1": st["l1"], "seed": st["seed"], "budget": budget}, metrics, trial_id=tid
            )
            runlog.log_runs(spark, [rec], work_dir(spark, "runlog"))
            scores.append((metrics["loss"], tid, metrics["accuracy"]))
        scores.sort()
        keep = {tid for _, tid, _ in scores[: math.ceil(len(scores) / 2)]}
        for loss, tid, acc in scores:
            rows.append((tid, budget, alive[tid]["l1"], alive[tid]["seed"], float(loss), float(acc), tid in keep))
        alive = {tid: st for tid, st in alive.items() if tid in keep} if len(alive) > 1 else {}
        budget *= 2
    train.unpersist()
    valid.unpersist()
    return spark.createDataFrame(rows, "trial_id long, rung int, l1 int, seed int, loss double, accuracy double, kept boolean")


def digit_requests(requests: DataFrame, champions: DataFrame) -> DataFrame:
    """Digit requests, one per request_id: parsed pixels, error, and the resolved model."""
    parsed = validation.parse_digit_requests(requests.where(F.col("endpoint") == "digits"))
    one = parsed.select(
        "request_id", "endpoint", "model_name", "received_at", "pixels", F.col("error").alias("_perr")
    ).dropDuplicates(["request_id"])
    resolved = registry.resolve_models(one, champions)
    return resolved.withColumn("error", F.coalesce(F.col("_perr"), F.col("error"))).drop("_perr")


def classify_explain(resolved: DataFrame, models: dict, train_pixels: DataFrame) -> DataFrame:
    """Percentages, answer and the nearest training image in explanation space.

    ``models`` maps a model URI to (classifier, neighbour table).  Each model
    scores only the requests resolved to it; the explanation is an exact
    nearest-neighbour search of the request's vector over that model's table.
    The parsed requests are saved first, and only models that they ask for are run.
    """
    resolved = saved(resolved)
    ok = F.col("error").isNull()
    asked = {row["model_uri"] for row in resolved.where(ok).select("model_uri").distinct().toLocalIterator()}
    parts = []
    for uri, (model, table) in models.items():
        if uri not in asked:
            continue
        sel = resolved.where(ok & (F.col("model_uri") == uri)).withColumn("normalized", dops.normalized())
        scored = sel.withColumn("z", dm.logits_column(model)).withColumn("vec", dm.embedding_column(model))
        scored = scored.withColumn("percentage", dm.percentages(F.col("z"))).withColumn("answer", dm.answer(F.col("percentage")))
        nn = neighbors.exact_knn(
            scored.select(F.col("request_id").alias("qid"), "vec"),
            table.select(F.col("image_id").alias("cid"), "vec", "label"),
            k=1,
        ).select(F.col("qid").alias("request_id"), F.col("cid").alias("exemplar_id"))
        withx = scored.join(nn, "request_id", "left").join(
            train_pixels.select(F.col("image_id").alias("exemplar_id"), F.col("pixels").alias("xai_result")),
            "exemplar_id",
            "left",
        )
        parts.append(withx)
    cols = ["request_id", "error", "percentage", "answer", "xai_result", "model_name", "endpoint", "received_at", "pixels"]
    missing = F.col("model_uri").isNull() | ~F.col("model_uri").isin(list(models))
    rest = resolved.where(~ok | missing).select(
        "request_id", F.when(ok, F.lit("missing_artifact")).otherwise(F.col("error")).alias("error"),
        F.lit(None).cast("array<double>").alias("percentage"),
        F.lit(None).cast("int").alias("answer"),
        F.lit(None).cast("array<smallint>").alias("xai_result"),
        "model_name", "endpoint", "received_at", "pixels",
    )
    out = rest
    for p in parts:
        out = out.unionByName(p.select(*cols))
    return out


def publish(spark: SparkSession, store: ModelStore, uris: Sequence[str], model, neighbours: DataFrame) -> None:
    """Save a classifier under each of its URIs; its neighbour table is saved once, under the first, and shared."""
    for uri in uris:
        base = store.path_for(uri)
        model.write().overwrite().save(f"{base}/{CLASSIFIER_DIR}")
        if uri == uris[0]:
            neighbours.write.mode("overwrite").parquet(f"{base}/{NEIGHBOURS_DIR}")
        else:
            spark.createDataFrame([(uris[0],)], "uri string").coalesce(1).write.mode("overwrite").parquet(f"{base}/{SHARED_DIR}")


def load_digit_models(spark: SparkSession, uris, store_root: str) -> dict:
    """Classifier and neighbour table of each URI that has a stored model."""
    store = ModelStore(store_root)
    out = {}
    for u in uris:
        if store.has(spark, u):
            base, shared = store.path_for(u), f"{store.path_for(u)}/{SHARED_DIR}"
            owner = store.path_for(spark.read.parquet(shared).first()["uri"]) if path_exists(spark, shared) else base
            out[u] = (
                MultilayerPerceptronClassificationModel.load(f"{base}/{CLASSIFIER_DIR}"),
                spark.read.parquet(f"{owner}/{NEIGHBOURS_DIR}"),
            )
    return out


def digit_classify_explain_with(spark: SparkSession, tables_dir: str, store_root: str, log: str | None = None) -> DataFrame:
    """Classify digit requests with the champions' classifiers found in a model store, and log each once."""
    champions = read_table(spark, tables_dir, "champions")
    resolved = digit_requests(read_table(spark, tables_dir, "score_requests"), champions)
    models = load_digit_models(spark, registry.production_uris(champions), store_root)
    train = dplans.version_split(spark, tables_dir, "train").select("image_id", "pixels")
    pinned = (F.col("exp_name") == dplans.EXP_NAME) & (F.col("version") == dplans.VERSION) & (F.col("split") == "train")
    means = dplans.class_mean_intensity(spark, tables_dir).where(pinned)
    means = means.select(F.col("label").alias("answer"), F.col("mean_intensity").alias("class_intensity"))
    return logged(classify_explain(resolved, models, train), ["answer", "percentage"], log, means)
