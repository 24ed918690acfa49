"""Scoring across endpoints: unified results, the prediction log and external models.

Each endpoint's scoring job resolves requests to production champions and
loads each distinct model once from a model store.  This module combines the
three into one row per request with a JSON result, and writes the prediction
log keyed by request_id so that appending the same requests twice adds nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.models import served
from cairn.models.store import ModelStore
from cairn.operators import digits as dops
from cairn.operators import registry, validation
from cairn.plans import digit_models, digits, forecast, insurance_models
from cairn.sources.tables import read_table

RESULT_COLUMNS = ["request_id", "endpoint", "received_at", "model_name", "error", "result", "input_intensity", "answer"]


def score_requests(
    requests: DataFrame, champions: DataFrame, stores: dict[str, str], train_pixels: DataFrame
) -> DataFrame:
    """Every request scored by its endpoint; one row per request_id with a JSON result.

    ``stores`` maps endpoint to the model-store root of its artifacts.
    """
    spark = requests.sparkSession
    uris = registry.production_uris(champions)
    parts = []
    if "insurance" in stores:
        models = served.stored(spark, ModelStore(stores["insurance"]), uris)
        ins = insurance_models.score_insurance(insurance_models.insurance_requests(requests, champions), models)
        parts.append(
            ins.select(
                "request_id", "endpoint", "received_at", "model_name", "error",
                F.when(F.col("error").isNull(), F.to_json(F.struct("charges"))).alias("result"),
                F.lit(None).cast("double").alias("input_intensity"), F.lit(None).cast("int").alias("answer"),
            )
        )
    if "temperature" in stores:
        models = served.stored(spark, ModelStore(stores["temperature"]), uris)
        tmp = forecast.score_forecasts(forecast.temperature_requests(requests, champions), models)
        parts.append(
            tmp.select(
                "request_id", "endpoint", "received_at", "model_name", "error",
                F.when(F.col("error").isNull(), F.to_json(F.struct("forecast"))).alias("result"),
                F.lit(None).cast("double").alias("input_intensity"), F.lit(None).cast("int").alias("answer"),
            )
        )
    if "digits" in stores:
        models = digit_models.load_digit_models(spark, uris, stores["digits"])
        dig = digit_models.classify_explain(digit_models.digit_requests(requests, champions), models, train_pixels)
        parts.append(
            dig.select(
                "request_id", "endpoint", "received_at", "model_name", "error",
                F.when(F.col("error").isNull(), F.to_json(F.struct("answer", "percentage"))).alias("result"),
                F.when(F.col("pixels").isNotNull(), dops.intensity("pixels")).alias("input_intensity"),
                "answer",
            )
        )
    others = requests.where(~F.col("endpoint").isin("insurance", "temperature", "digits"))
    other_rows = registry.resolve_models(
        validation.with_payload(others).select(
            "request_id", "endpoint", "received_at", "model_name",
            validation.request_error(F.col("endpoint"), F.col("_v")).alias("_verr"),
        ).dropDuplicates(["request_id"]),
        champions,
    ).select(
        "request_id", "endpoint", "received_at", "model_name", F.col("_verr").alias("error"),
        F.lit(None).cast("string").alias("result"), F.lit(None).cast("double").alias("input_intensity"),
        F.lit(None).cast("int").alias("answer"),
    )
    out = other_rows
    for p in parts:
        out = out.unionByName(p)
    return out


def prediction_log(scored: DataFrame, class_means: DataFrame, exp_name: str = "digits", version: int = 3) -> DataFrame:
    """Log rows: the scored request plus the class mean intensity of its answer."""
    ref = class_means.where(
        (F.col("exp_name") == exp_name) & (F.col("version") == version) & (F.col("split") == "train")
    ).select(F.col("label").alias("answer"), F.col("mean_intensity").alias("class_intensity"))
    j = scored.join(F.broadcast(ref), "answer", "left")
    return j.select(
        "request_id", "endpoint", "received_at", "model_name", "error", "result", "input_intensity",
        F.when(F.col("answer").isNotNull(), F.col("class_intensity")).alias("class_intensity"),
    )


def scoring_stores_log(spark: SparkSession, tables_dir: str, stores: dict[str, str]) -> DataFrame:
    """The prediction log of all requests, scored with the champions found in ``stores``."""
    champions = read_table(spark, tables_dir, "champions")
    requests = read_table(spark, tables_dir, "score_requests")
    train = digits.version_split(spark, tables_dir, "train").select("image_id", "pixels")
    scored = score_requests(requests, champions, stores, train)
    return prediction_log(scored, digits.class_mean_intensity(spark, tables_dir))


def forecaster_predict_fn(path: str):
    """A ``make_predict_fn`` for a saved forecaster: loaded once per Python worker."""

    def make():
        import json
        import os

        local = path[len("file:"):] if path.startswith("file:") else path
        with open(os.path.join(local, "forecaster.json")) as fh:
            d = json.load(fh)
        coef = np.asarray(d["coef"])
        w, lags = d["window"], d["lags"]

        def predict(x: np.ndarray) -> np.ndarray:
            xl = x.reshape(len(x), w)[:, w - lags :]
            return np.hstack([xl, np.ones((len(xl), 1))]) @ coef

        return predict

    return make


def score_with_model(
    df: DataFrame, input_col: str, make_predict_fn, width: int, out_width: int, batch_size: int = 512
) -> DataFrame:
    """Score a fixed-width numeric array column with any model behind ``make_predict_fn``.

    ``make_predict_fn`` returns a function from a NumPy batch to predictions;
    ``predict_batch_udf`` runs it on Arrow batches and keeps the loaded model
    per Python worker, so a framework model loads once, not once per row.
    """
    udf = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[width]],
    )
    return df.withColumn("prediction", udf(F.col(input_col)))
