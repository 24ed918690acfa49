"""The drift gate over many polls at once: every station's polls are judged in order, beside all other stations.

A poll that passes moves its station's mark and joins the history that the next
poll is compared with, so the polls of one station follow each other.  Stations
don't depend on each other, so each is one group of a single Spark job, however
many polls there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import missing_to_null
from cairn.operators.weather import FEATURES
from cairn.session import ship_package

BINS = 10
VERDICT_SCHEMA = (
    "station string, poll_id bigint, mark timestamp_ntz, rejected boolean, "
    "distances array<struct<feature: string, baseline_n: bigint, batch_n: bigint, distance: double, usual: double>>"
)
_DISTANCES = pa.list_(pa.struct([("feature", pa.string()), ("baseline_n", pa.int64()), ("batch_n", pa.int64()), ("distance", pa.float64()), ("usual", pa.float64())]))
_VERDICTS = pa.schema([("station", pa.string()), ("poll_id", pa.int64()), ("mark", pa.timestamp("us")), ("rejected", pa.bool_()), ("distances", _DISTANCES)])


class _Baseline:
    """Value shares of one feature in stored history, and how far single days usually lie from them."""

    def __init__(self, day: np.ndarray, days: int, values: np.ndarray):
        present = ~np.isnan(values)
        self.n, self.usual, found = int(present.sum()), 0.0, values[present]
        if not self.n:
            return
        self.low, self.high = found.min(), found.max()
        table = np.bincount(day[present] * BINS + self._bins(found), minlength=days * BINS).reshape(days, BINS)
        self.shares = table.sum(axis=0) / self.n
        inner = table[1:-1]  # the first and last day may be incomplete
        inner = inner[inner.sum(axis=1) > 0]
        if len(inner):
            self.usual = float(np.abs(inner / inner.sum(axis=1, keepdims=True) - self.shares).max())

    def _bins(self, values: np.ndarray) -> np.ndarray:
        if self.low == self.high:
            return np.zeros(len(values), int)
        with np.errstate(all="ignore"):
            place = np.floor(BINS * (values - self.low) / (self.high - self.low))
        return np.clip(np.where(np.isnan(place), 0, place), 0, BINS - 1).astype(int)

    def compared(self, feature: str, values: np.ndarray) -> dict:
        """The batch's distance, as in :func:`cairn.operators.profiling.drift_distances`."""
        found, distance = values[~np.isnan(values)], None
        if self.n and len(found):
            distance = float(np.abs(np.bincount(self._bins(found), minlength=BINS) / len(found) - self.shares).max())
        return {"feature": feature, "baseline_n": self.n, "batch_n": len(found), "distance": distance, "usual": self.usual}


def _measures(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Times, and one column of values for each feature, missing ones as NaN."""
    values = [rows[c].to_numpy().astype(float) for c in FEATURES]
    return rows["time"].to_numpy().astype("datetime64[us]"), np.column_stack(values)


def _judged(threshold: float):
    """One station's polls in order of their id, each against the history that the earlier ones left."""

    def run(key: tuple, history: pa.Table, polls: pa.Table) -> pa.Table:
        times, values = _measures(history)
        poll_ids, (new_times, new_values) = polls["poll_id"].to_numpy(), _measures(polls)
        baseline, out = None, []
        for poll in np.unique(poll_ids):
            mark = times.max() if len(times) else None
            own = poll_ids == poll
            own &= True if mark is None else new_times > mark
            distances = []
            if own.any():
                if baseline is None:
                    below = times < mark if len(times) else np.zeros(0, bool)
                    days, day = np.unique(times[below].astype("datetime64[D]"), return_inverse=True)
                    baseline = [_Baseline(day, len(days), column) for column in values[below].T]
                distances = [b.compared(f, column) for b, f, column in zip(baseline, FEATURES, new_values[own].T, strict=True)]
            rejected = any(d["distance"] is not None and d["distance"] > d["usual"] + threshold for d in distances)
            out.append({"station": key[0].as_py(), "poll_id": int(poll), "mark": mark and mark.item(), "rejected": rejected, "distances": distances})
            if own.any() and not rejected:
                times, values, baseline = np.concatenate([times, new_times[own]]), np.concatenate([values, new_values[own]]), None
        return pa.Table.from_pylist(out, _VERDICTS)

    return run


def judge_polls(polls: DataFrame, history: DataFrame, threshold: float) -> DataFrame:
    """Per station and poll: the mark it was compared with, its distances and whether it was rejected.

    ``polls`` has (poll_id, station, time, the measures), ``history`` the same
    without poll_id.  ``distances`` is empty when no row lies past the mark.
    """
    ship_package(polls.sparkSession)
    measures = ["station", "time", *[missing_to_null(F.col(c).cast("double")).alias(c) for c in FEATURES]]
    fetched = polls.select("station").distinct()  # others have nothing to judge
    old = history.join(fetched, "station", "left_semi").select(*measures)
    return old.groupBy("station").cogroup(polls.select("poll_id", *measures).groupBy("station")).applyInArrow(_judged(threshold), VERDICT_SCHEMA)
