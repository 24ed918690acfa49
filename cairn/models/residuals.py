"""Errors of a forecaster over the windows of its series, gathered by predicted hour.

Neighbouring windows predict the same hours.  Their errors are merged inside the
task that makes the forecasts, so one row per hour leaves it, not one per window
and step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import merged_variance
from cairn.models.served import Artifact, unpacked
from cairn.session import ship_package

_FIELDS = {"at": pa.int32(), "residuals": pa.int64(), "absolute": pa.float64(), "mean": pa.float64(), "squares": pa.float64()}
_TYPE = "array<struct<at:int,residuals:bigint,absolute:double,mean:double,squares:double>>"


def hourly_residuals(chunks: DataFrame, keys: list[str], model: Artifact, w: int, p: int, part: int = 2) -> DataFrame:
    """Forecast minus actual value over all windows of one part of the split.

    ``chunks`` come from :func:`cairn.operators.timeseries.split_chunks`.
    Columns: keys, predicted ``time``, number of ``residuals``, sum of their
    ``absolute`` values, ``mean``, and sum of ``squares`` around that mean.  An
    hour near the end of a chunk can have two rows.
    """
    spark = chunks.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    def merged(vals: pa.Array, lo: pa.Array, hi: pa.Array) -> pa.Array:
        found, sizes = [], [0]
        for v, a, b in zip(vals, lo.to_pylist(), hi.to_pylist(), strict=True):
            windows = sliding_window_view(v.values.to_numpy(zero_copy_only=False)[a : b + w + p - 1], w + p)
            errors = unpacked(*sent.value)(windows[:, :w]) - windows[:, w:]
            n, total, absolute, squares = np.zeros((4, b - a + p - 1))
            for k, e in enumerate(errors.T):
                own = slice(k, k + b - a)
                n[own] += 1
                total[own] += e
                absolute[own] += np.abs(e)
            mean = total / n
            for k, e in enumerate(errors.T):
                squares[k : k + b - a] += (e - mean[k : k + b - a]) ** 2
            found.append((np.arange(len(n)) + a + w, n, absolute, mean, squares))
            sizes.append(len(n))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * len(_FIELDS)
        cells = pa.StructArray.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, _FIELDS.values(), strict=True)], list(_FIELDS))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), cells)

    bounds = F.col("bounds")
    own = chunks.select(*keys, "hour", "vals", bounds[part].alias("_lo"), bounds[part + 1].alias("_hi")).where("_lo < _hi")
    cells = own.select(*keys, "hour", F.explode(F.arrow_udf(merged, _TYPE)("vals", "_lo", "_hi")).alias("e"))
    return cells.select(*keys, F.timestamp_add("HOUR", F.col("e.at"), F.col("hour")).alias("time"), "e.residuals", "e.absolute", "e.mean", "e.squares")


def drift_by_week(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """Number, mean and population deviation of the residuals per key and week, which starts on Monday.

    A week has a few hundred rows at most, so they can be merged around their common mean.
    """
    week = F.to_date(F.date_trunc("week", "time")).alias("week")
    parts = hourly.groupBy(*keys, week).agg(
        F.sum("residuals").alias("residuals"),
        (F.sum(F.col("mean") * F.col("residuals")) / F.sum("residuals")).alias("mean_residual"),
        F.collect_list(F.struct(F.col("residuals").alias("n"), "mean", "squares")).alias("_parts"),
    )
    spread = F.sqrt(merged_variance("_parts", F.col("mean_residual")))
    return parts.select(*keys, "week", "residuals", "mean_residual", spread.alias("sd_residual"))
