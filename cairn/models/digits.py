"""Digit classifier: a multilayer perceptron, its embeddings and its class percentages.

MLlib's perceptron trains distributed with L-BFGS.  It does not expose hidden
activations, so the forward pass is recomputed from ``model.weights`` in an
Arrow-batched UDF: each layer stores an ``in x out`` weight block (row-major
in NumPy) followed by ``out`` biases; hidden layers use a sigmoid and the last
a softmax.  The explanation vector of an image is its last hidden layer
followed by ten times its class probabilities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cairn.functions.columns import round_half_even
from cairn.operators.digits import CLASSES, PIXELS

HIDDEN_LAST = 64
# Scale of the class probabilities inside the explanation vector.
PROBABILITY_SCALE = 10.0


def classifier(l1: int = 128, max_iter: int = 100, seed: int = 42, inputs: int = PIXELS, initial=None):
    mlp = MultilayerPerceptronClassifier(
        featuresCol="features_vec",
        labelCol="label_d",
        layers=[inputs, l1, HIDDEN_LAST, CLASSES],
        maxIter=max_iter,
        seed=seed,
        solver="l-bfgs",
    )
    if initial is not None:
        mlp.setInitialWeights(initial)
    return mlp


def training_frame(df: DataFrame, input_col: str = "normalized") -> DataFrame:
    return df.withColumn("features_vec", array_to_vector(F.col(input_col))).withColumn(
        "label_d", F.col("label").cast("double")
    )


def layer_params(model: MultilayerPerceptronClassificationModel) -> list[tuple[np.ndarray, np.ndarray]]:
    sizes = list(model.getLayers())
    flat = model.weights.toArray()
    out, pos = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        w = flat[pos : pos + a * b].reshape(a, b)
        pos += a * b
        bias = flat[pos : pos + b]
        pos += b
        out.append((w, bias))
    return out


def forward(layers: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(last hidden activations, output logits) for a batch of inputs."""
    h = x
    for w, b in layers[:-1]:
        h = 1.0 / (1.0 + np.exp(-(h @ w + b)))
    w, b = layers[-1]
    return h, h @ w + b


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def embedding_column(model: MultilayerPerceptronClassificationModel, input_col: str = "normalized") -> Column:
    """74 doubles per row: the last hidden layer, then 10 x the class probabilities."""
    layers = layer_params(model)
    scale = PROBABILITY_SCALE

    # The body only uses NumPy so that workers need nothing else to run it.
    @pandas_udf("array<double>")
    def embed(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype=object)
        h = np.stack(col.to_numpy()).astype(np.float64)
        for w, b in layers[:-1]:
            h = 1.0 / (1.0 + np.exp(-(h @ w + b)))
        z = h @ layers[-1][0] + layers[-1][1]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        prob = z / z.sum(axis=1, keepdims=True)
        return pd.Series(list(np.hstack([h, scale * prob])))

    return embed(F.col(input_col))


def logits_column(model: MultilayerPerceptronClassificationModel, input_col: str = "normalized") -> Column:
    layers = layer_params(model)

    @pandas_udf("array<double>")
    def logits(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype=object)
        h = np.stack(col.to_numpy()).astype(np.float64)
        for w, b in layers[:-1]:
            h = 1.0 / (1.0 + np.exp(-(h @ w + b)))
        return pd.Series(list(h @ layers[-1][0] + layers[-1][1]))

    return logits(F.col(input_col))


def percentages(logits: Column) -> Column:
    """Softmax x 100, rounded half to even at 2 decimals; the maximum is subtracted first."""
    m = F.array_max(logits)
    e = F.transform(logits, lambda z: F.exp(z - m))
    total = F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    return F.transform(e, lambda x: round_half_even(x / total * 100.0, 2))


def answer(percent: Column) -> Column:
    """Index of the first largest percentage."""
    return (F.array_position(percent, F.array_max(percent)) - 1).cast("int")


def validation_metrics(model, valid: DataFrame, input_col: str = "normalized") -> tuple[DataFrame, dict]:
    """Per-class accuracy rows and the run metrics: loss (mean cross-entropy), accuracy, per-class %."""
    lg = valid.select("label", logits_column(model, input_col).alias("z"))
    m = F.array_max("z")
    lse = m + F.log(F.aggregate(F.transform("z", lambda x: F.exp(x - m)), F.lit(0.0), lambda a, x: a + x))
    pred = (F.array_position("z", F.array_max("z")) - 1).cast("int")
    scored = lg.select(
        "label",
        (lse - F.element_at("z", F.col("label") + 1)).alias("nll"),
        (pred == F.col("label")).alias("hit"),
    )
    per_class = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("images"), (100.0 * F.avg(F.col("hit").cast("double"))).alias("acc_percentage")
    )
    tot = scored.agg(F.avg("nll").alias("loss"), F.avg(F.col("hit").cast("double")).alias("accuracy")).first()
    metrics = {"loss": tot.loss, "accuracy": tot.accuracy}
    for r in per_class.collect():
        metrics[f"{r.label}_acc_percentage"] = r.acc_percentage
    return per_class, metrics
