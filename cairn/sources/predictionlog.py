"""The prediction log: one row for every scored request, with its result or error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.digits import intensity
from cairn.sources.io import write_snapshot
from cairn.sources.tables import fresh_dir, path_exists, work_dir


def append_log(log: DataFrame, path: str, keys: Sequence[str] = ("request_id",)) -> int:
    """Append log rows whose ``keys`` are not logged yet; returns the rows added."""
    spark = log.sparkSession
    fresh = log
    if path_exists(spark, path):
        seen = spark.read.parquet(path).select(*keys)
        fresh = log.join(seen, list(keys), "left_anti")
    fresh = fresh.persist()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(path)
    fresh.unpersist()
    return n


def log_rows(scored: DataFrame, answer: list[str], class_means: DataFrame | None = None) -> DataFrame:
    """Log rows of scored requests; the columns ``answer`` become the result, as JSON text.

    With ``class_means`` (answer, class_intensity), images are logged with their
    mean pixel beside the usual one of the class that they were given.
    """
    none: Column = F.lit(None).cast("double")
    if class_means is not None:
        scored = scored.join(F.broadcast(class_means), "answer", "left")
    return scored.select(
        "request_id", "endpoint", "received_at", "model_name", "error",
        F.when(F.col("error").isNull(), F.to_json(F.struct(*answer))).alias("result"),
        (none if class_means is None else F.when(F.col("pixels").isNotNull(), intensity("pixels"))).alias("input_intensity"),
        (none if class_means is None else F.col("class_intensity")).alias("class_intensity"),
    )


def logged(scored: DataFrame, answer: list[str], path: str | None = None, class_means: DataFrame | None = None) -> DataFrame:
    """Log each scored request once, at ``path`` or in the session's log, and return the same rows.

    The rows are written first, so that they are scored only once.
    """
    spark = scored.sparkSession
    kept = spark.read.parquet(write_snapshot(scored, f"{fresh_dir(spark, 'scored')}/rows"))
    append_log(log_rows(kept, answer, class_means), path or f"{work_dir(spark, 'prediction_log')}/log")
    return kept
