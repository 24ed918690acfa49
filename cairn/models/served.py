"""Models in the form that scoring uses: plain arrays, so that one pass serves them all.

A registry may name many models.  Instead of one plan branch for each, every
request carries its model's URI, and each Python worker unpacks a model when the
first request for it arrives and keeps it for later ones.

Artifacts lie in Parquet tables, which Spark reads from any file system.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.models.forecast import RidgeForecaster
from cairn.models.store import ModelStore
from cairn.operators.insurance import FEATURE_ORDER, NUMERIC
from cairn.operators.registry import production_uris
from cairn.session import ship_package
from cairn.sources.tables import path_exists

Predictor = Callable[[np.ndarray], np.ndarray]
FOLDER, SCHEMA = "served", "kind string, content binary"
#: A model's kind and its arrays, as one file's content.
Artifact = tuple[str, bytes]


def packed(model: object) -> Artifact:
    """A fitted model as an artifact."""
    if isinstance(model, RidgeForecaster):
        kind, arrays = "forecaster", {"coef": model.coef, "skip": np.array(model.window - model.lags)}
    elif isinstance(model, PipelineModel):
        kind, arrays = "trees", _packed_trees(model)
    else:
        raise TypeError(f"{type(model).__name__} can't be served")
    content = io.BytesIO()
    np.savez(content, **arrays)
    return kind, content.getvalue()


def _packed_trees(model: PipelineModel) -> dict[str, np.ndarray]:
    """Nodes of all trees as rows (feature, threshold, left, right, prediction); leaves have feature -1."""
    scaler = next(s for s in model.stages if s.hasParam("means"))
    boosted = model.stages[-1]
    nodes: list[list[float]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append([-1.0, 0.0, at, at, node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes[at][:2] = [split.featureIndex(), split.threshold()]
            nodes[at][2:4] = [add(node.leftChild()), add(node.rightChild())]
        return at

    roots = [add(tree._java_obj.rootNode()) for tree in boosted.trees]
    means, stds = (dict(zip(scaler.getInputCols(), scaler.getOrDefault(p))) for p in ("means", "stds"))
    return {
        "nodes": np.array(nodes),
        "roots": np.array(roots),
        "weights": np.array(boosted.treeWeights),
        "mean": np.array([means[c] if c in NUMERIC else 0.0 for c in FEATURE_ORDER]),
        "std": np.array([stds[c] if c in NUMERIC else 1.0 for c in FEATURE_ORDER]),
    }


def _product(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights``, summed in one order, so that a row's result never depends on its batch."""
    out = np.zeros((len(x), weights.shape[1]))
    for k, row in enumerate(weights):
        out += x[:, k, None] * row
    return out


def predictor(kind: str, content: bytes) -> Predictor:
    """A function from a batch of inputs to predictions, one row each."""
    with np.load(io.BytesIO(content)) as file:
        arrays = dict(file)
    if kind == "forecaster":
        return lambda x: _product(x[:, int(arrays["skip"]) :], arrays["coef"][:-1]) + arrays["coef"][-1]
    nodes, std = arrays["nodes"], arrays["std"]

    def charges(x: np.ndarray) -> np.ndarray:
        x = np.where(std > 0, (x - arrays["mean"]) / np.where(std > 0, std, 1), 0.0)
        at = np.tile(arrays["roots"], (len(x), 1))
        while (inner := nodes[at, 0] >= 0).any():
            value = np.take_along_axis(x, np.maximum(nodes[at, 0], 0).astype(int), axis=1)
            child = np.where(value <= nodes[at, 1], nodes[at, 2], nodes[at, 3]).astype(int)
            at = np.where(inner, child, at)
        return _product(nodes[at, 4], arrays["weights"][:, None])

    return charges


def publish(spark: SparkSession, store: ModelStore, uri: str, model: object) -> None:
    """Save a fitted model under its URI for scoring; an earlier one of that URI is replaced."""
    kind, content = packed(model)
    row = spark.createDataFrame([(kind, bytearray(content))], SCHEMA)
    row.coalesce(1).write.mode("overwrite").parquet(f"{store.path_for(uri)}/{FOLDER}")


def stored(spark: SparkSession, store: ModelStore, uris: Iterable[str], most_bytes: int = 256 << 20) -> Iterator[dict[str, Artifact]]:
    """The artifacts of ``uris`` by URI, in portions of about ``most_bytes``; missing ones are left out."""
    part: dict[str, Artifact] = {}
    size = 0
    for uri in uris:
        path = f"{store.path_for(uri)}/{FOLDER}"
        if path_exists(spark, path):
            row = spark.read.schema(SCHEMA).parquet(path).first()
            part[uri] = (row["kind"], bytes(row["content"]))
            size += len(row["content"])
            if size >= most_bytes:
                yield part
                part, size = {}, 0
    if part:
        yield part


def champion(spark: SparkSession, champions: DataFrame, name: str, store: ModelStore) -> tuple[str, Artifact] | None:
    """URI and artifact of the production model ``name``, or None while it isn't stored."""
    uris = production_uris(champions.where(F.col("model_name") == name))
    return next((item for part in stored(spark, store, uris) for item in part.items()), None)


@lru_cache(maxsize=64)
def unpacked(kind: str, content: bytes) -> Predictor:
    """The model of an artifact; a worker unpacks it once."""
    return predictor(kind, content)


def predict(resolved: DataFrame, models: Iterable[dict[str, Artifact]], inputs: str, output: str) -> DataFrame:
    """Add ``output``, the prediction of each row's own model for its array ``inputs``.

    ``resolved`` has (model_uri, error).  Rows with an error get NULL, and those
    whose model has no artifact the error 'missing_artifact'.  Each portion of
    ``models`` is sent to the workers once; usually one portion holds them all.
    """
    spark, known = resolved.sparkSession, []
    ship_package(spark)
    found = F.lit(None).cast("array<double>")
    for part in models:
        mine = F.col("error").isNull() & F.col("model_uri").isin(list(part))
        # Other rows go in as NULL, and so don't reach a model.
        found = F.coalesce(_predictions(spark, part)(F.when(mine, F.col("model_uri")), F.when(mine, F.col(inputs))), found)
        known += part
    missing = F.col("error").isNull() & ~F.coalesce(F.col("model_uri").isin(known), F.lit(False))
    error = F.when(missing, F.lit("missing_artifact")).otherwise(F.col("error"))
    return resolved.withColumn(output, found).withColumn("error", error)


def _predictions(spark: SparkSession, models: dict[str, Artifact]):
    sent = spark.sparkContext.broadcast(models)

    def answer(uri: pa.Array, inputs: pa.Array) -> pa.Array:
        names, out = np.array(uri.to_pylist(), object), [None] * len(uri)
        for name in {n for n in names if n is not None}:
            rows = np.flatnonzero(names == name)
            own = inputs.take(pa.array(rows))
            x = own.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
            for k, y in zip(rows.tolist(), unpacked(*sent.value[name])(x), strict=True):
                out[k] = y
        return pa.array(out, pa.list_(pa.float64()))

    return F.arrow_udf(answer, "array<double>")
