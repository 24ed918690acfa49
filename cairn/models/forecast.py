"""Multi-horizon forecaster: ridge autoregression fitted from sufficient statistics.

Each input window (the last ``w`` hours) predicts the next ``p`` hours with one
linear map plus intercept.  Training never builds windows: every task sums
lagged products along runs of hours, ``X'X``, ``X'Y`` and ``Y'Y`` of each part of
the split follow from them, and only these small matrices are solved.  Because
the statistics for ``w`` lags contain those of every shorter lag count, a whole
grid of penalties and lag counts costs one pass over the hours.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cairn.session import ship_package

def _moments(first: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of products of all window positions, from those with the first position.

    Moving both positions on by one hour drops each run's first product and
    takes in the one after its last; ``edges`` holds the sums of these changes.
    """
    out = np.empty((len(first), len(first)))
    out[0] = out[:, 0] = first
    for i in range(1, len(first)):
        out[i, i:] = out[i - 1, i - 1 : -1] + edges[i - 1, i - 1 :]
        out[i:, i] = out[i, i:]
    return out


def _sums(parts: Sequence[str], span: int):
    """Per part of the split, the flat matrix of summed products of (window, 1) with itself."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        first, total = np.zeros((len(parts), span)), np.zeros((len(parts), span))
        edges, moved, count = np.zeros((len(parts), span - 1, span - 1)), np.zeros((len(parts), span - 1)), np.zeros(len(parts))
        for batch in batches:
            for vals, bounds in zip(batch.column("vals"), batch.column("bounds"), strict=True):
                v = vals.values.to_numpy(zero_copy_only=False)
                cuts = bounds.as_py()
                for k, (lo, hi) in enumerate(pairwise(cuts)):
                    if hi > lo:
                        head, tail = v[lo : lo + span - 1], v[hi : hi + span - 1]
                        first[k] += v[lo:hi] @ sliding_window_view(v[lo : hi + span - 1], span)
                        edges[k] += np.outer(tail, tail) - np.outer(head, head)
                        total[k, 0] += v[lo:hi].sum()
                        moved[k] += tail - head
                        count[k] += hi - lo
        total[:, 1:] = total[:, :1] + np.cumsum(moved, axis=1)
        flat = []
        for k in np.flatnonzero(count):
            products = np.empty((span + 1, span + 1))
            products[:span, :span] = _moments(first[k], edges[k])
            products[span, :span] = products[:span, span] = total[k]
            products[span, span] = count[k]
            flat.append((parts[k], products.ravel()))
        if flat:
            yield pa.record_batch([pa.array(c) for c in zip(*flat, strict=True)], ["part", "products"])

    return run


def sufficient_stats(chunks: DataFrame, w: int, p: int, parts: Sequence[str] = ("train", "valid", "test")) -> dict[str, dict]:
    """Least-squares statistics of each part's windows, as NumPy arrays on the driver.

    ``chunks`` come from :func:`cairn.operators.timeseries.split_chunks`.  No
    window is built: the products of hours k apart are summed along each run,
    and everything else follows from its ends.  Each task gives one matrix per
    part; Spark adds them up cell by cell, so the driver gets one per part,
    whatever the number of series.
    """
    ship_package(chunks.sparkSession)
    sums = chunks.select("vals", "bounds").mapInArrow(_sums(parts, w + p), "part string, products array<double>")
    cells = sums.select("part", F.posexplode("products").alias("cell", "x")).groupBy("part", "cell").agg(F.sum("x").alias("x"))
    found = cells.toPandas()
    out = {}
    for part, own in found.groupby("part"):
        m = own.sort_values("cell")["x"].to_numpy().reshape(w + p + 1, w + p + 1)
        x, y = np.r_[0:w, w + p], np.r_[w : w + p]
        out[part] = {"n": int(m[-1, -1]), "xtx": m[np.ix_(x, x)], "xty": m[np.ix_(x, y)], "yty": float(np.trace(m[np.ix_(y, y)]))}
    return out


def _lag_index(w: int, lags: int) -> np.ndarray:
    """Columns of the last ``lags`` inputs plus the intercept."""
    return np.r_[np.arange(w - lags, w), w]


def solve(stats: dict, w: int, lags: int, penalty: float) -> np.ndarray:
    idx = _lag_index(w, lags)
    a = stats["xtx"][np.ix_(idx, idx)].copy()
    reg = np.eye(len(idx)) * penalty
    reg[-1, -1] = 0.0
    return np.linalg.solve(a + reg, stats["xty"][idx])


def sse(stats: dict, beta: np.ndarray, w: int, lags: int) -> float:
    """Sum of squared errors of ``beta`` over the windows behind ``stats``."""
    idx = _lag_index(w, lags)
    xtx = stats["xtx"][np.ix_(idx, idx)]
    xty = stats["xty"][idx]
    return float(stats["yty"] - 2.0 * np.sum(beta * xty) + np.sum(beta * (xtx @ beta)))


@dataclass
class RidgeForecaster:
    """Fitted coefficients: (lags + 1) x p, the intercept last."""

    window: int
    horizon: int
    lags: int
    penalty: float
    coef: np.ndarray

    def predict_array(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=np.float64)
        xl = x[:, self.window - self.lags :]
        return np.hstack([xl, np.ones((len(xl), 1))]) @ self.coef

    def predict_column(self, features_col: str = "features") -> F.Column:
        """A vectorised column of forecasts (array<double>) for an array<double> input column."""
        coef, w, lags = self.coef, self.window, self.lags

        @pandas_udf("array<double>")
        def forecast(col: pd.Series) -> pd.Series:
            if len(col) == 0:
                return pd.Series([], dtype=object)
            x = np.stack(col.to_numpy()).astype(np.float64)[:, w - lags :]
            out = np.hstack([x, np.ones((len(x), 1))]) @ coef
            return pd.Series(list(out))

        return forecast(F.col(features_col))

    def save(self, path: str) -> None:
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
        with open(os.path.join(local, "forecaster.json"), "w") as fh:
            json.dump(
                {
                    "window": self.window,
                    "horizon": self.horizon,
                    "lags": self.lags,
                    "penalty": self.penalty,
                    "coef": self.coef.tolist(),
                },
                fh,
            )

    @classmethod
    def load(cls, path: str) -> "RidgeForecaster":
        local = path[len("file:"):] if path.startswith("file:") else path
        with open(os.path.join(local, "forecaster.json")) as fh:
            d = json.load(fh)
        return cls(d["window"], d["horizon"], d["lags"], d["penalty"], np.asarray(d["coef"]))


DEFAULT_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
DEFAULT_LAGS = (24, 48, 72)


def grid_search(
    stats_train: dict,
    stats_valid: dict,
    w: int,
    p: int,
    penalties: Sequence[float] = DEFAULT_PENALTIES,
    lags: Sequence[int] = DEFAULT_LAGS,
) -> tuple[RidgeForecaster, list[dict]]:
    """Fit every (lags, penalty) on train statistics, score on valid; return the best and all trials."""
    trials = []
    best = None
    for L in lags:
        for lam in penalties:
            beta = solve(stats_train, w, L, lam)
            mse = sse(stats_valid, beta, w, L) / max(stats_valid["n"] * p, 1)
            trials.append({"lags": L, "penalty": lam, "valid_mse": mse})
            if best is None or mse < best[0]:
                best = (mse, RidgeForecaster(w, p, L, lam, beta))
    return best[1], trials
