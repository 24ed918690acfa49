"""Hourly grids, forward fill, forecast windows, chronological splits and errors.

A series is identified by its key columns (a station) and ordered by time.
One series may be very long, so nothing here puts a whole series into one
task:

* the hourly grid and the forward fill run per (series, time bucket); the last
  known value of earlier buckets is carried in through a small window over
  bucket summaries;
* forecast windows are cut from bounded chunks of consecutive hours, each chunk
  holding copies of the first ``span - 1`` hours of the next one;
* a window's position within its series follows from its hour and the series'
  first hour with a value, not from a row number over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import hour_of, missing_to_null

# Hours per bucket of the forward fill and per chunk of the window cutter.
FILL_BUCKET_HOURS = 24 * 28
WINDOW_CHUNK_HOURS = 512


def _hours_after(start, n):
    return F.timestamp_add("HOUR", n, start)


def missing_hours(rows: DataFrame, keys: Sequence[str], time_col: str = "time") -> DataFrame:
    """Each series' unbroken runs of hours without any row, between its first and last hour.

    Only distinct hours reach the window, so copies add nothing to it.
    """
    keys = list(keys)
    hours = rows.select(*keys, hour_of(time_col).alias("_hour")).distinct()
    later = F.lead("_hour").over(Window.partitionBy(*keys).orderBy("_hour"))
    missing = F.timestamp_diff("HOUR", F.col("_hour"), F.col("_later")) - 1
    return hours.withColumn("_later", later).where(missing > 0).select(
        *keys,
        (F.col("_hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("_later") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        missing.alias("hours"),
    )


def hourly_fill(
    clean: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    time_col: str = "time",
    bucket_hours: int = FILL_BUCKET_HOURS,
) -> DataFrame:
    """Complete hourly grid per series with every feature forward-filled.

    Input has one row per (keys, time).  Output has one row per key and whole
    hour from its first to its last time, with ``present`` (a stored row exists),
    ``pos`` (hours since the series' first hour) and ``n_hours`` (grid length).
    NULL and NaN are missing; leading gaps stay NULL.
    """
    keys = list(keys)
    base = clean.select(
        *keys, F.col(time_col).alias("time"), *[missing_to_null(c).alias(c) for c in features]
    ).withColumn("_present", F.lit(True))
    bounds = base.groupBy(*keys).agg(F.min("time").alias("_first"), F.max("time").alias("_last"))
    n_hours = F.timestamp_diff("HOUR", F.col("_first"), F.col("_last")) + 1
    buckets = bounds.select(
        *keys,
        "_first",
        "_last",
        n_hours.alias("n_hours"),
        F.explode(F.sequence(F.lit(0), F.floor((n_hours - 1) / bucket_hours).cast("int"))).alias("_bucket"),
    )
    lo = F.col("_bucket") * bucket_hours
    grid = buckets.select(
        *keys,
        "_first",
        "n_hours",
        "_bucket",
        F.explode(F.sequence(lo, F.least(lo + (bucket_hours - 1), F.col("n_hours") - 1))).alias("pos"),
    ).withColumn("time", _hours_after(F.col("_first"), F.col("pos")))
    rows = grid.join(base, keys + ["time"], "left")

    in_bucket = (
        Window.partitionBy(*keys, "_bucket").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = rows.select(
        *keys,
        "time",
        "pos",
        "n_hours",
        "_bucket",
        F.coalesce(F.col("_present"), F.lit(False)).alias("present"),
        *[F.last(c, ignorenulls=True).over(in_bucket).alias(c) for c in features],
    )
    # The last known value of each bucket, then of all earlier buckets.
    ends = filled.groupBy(*keys, "_bucket").agg(
        *[F.max_by(c, "pos").alias(c) for c in features]
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(
        *keys, "_bucket", *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in features]
    )
    out = filled.join(carry, keys + ["_bucket"], "left")
    return out.select(
        *keys,
        "time",
        *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) for c in features],
        "present",
        "pos",
        "n_hours",
    )


def _chunks(grid: DataFrame, keys: Sequence[str], value_col: str, span: int, chunk_hours: int) -> DataFrame:
    """Runs of consecutive hours: keys, _chunk, _first, n_hours and the run's values ``_vals``.

    ``grid`` has keys, time, pos, n_hours and the value column, one row per
    hour of a complete hourly grid.  Each run of ``chunk_hours`` hours also
    holds the first ``span - 1`` hours of the next one, so every window lies
    inside the chunk where it starts.  ``_first`` is the series' first hour.
    """
    keys = list(keys)
    pos = F.col("pos")
    own = F.floor(pos / chunk_hours).cast("int")
    targets = F.when(
        (pos >= chunk_hours) & (F.pmod(pos, F.lit(chunk_hours)) < span - 1), F.array(own, own - 1)
    ).otherwise(F.array(own))
    first = F.timestamp_add("HOUR", -pos, F.col("time"))
    cells = grid.select(
        *keys,
        "n_hours",
        first.alias("_first"),
        F.struct("pos", F.col(value_col).alias("v")).alias("cell"),
        F.explode(targets).alias("_chunk"),
    )
    chunks = cells.groupBy(*keys, "_chunk").agg(
        F.array_sort(F.collect_list("cell")).alias("cells"),
        F.max("n_hours").alias("n_hours"),
        F.min("_first").alias("_first"),
    )
    return chunks.select(*keys, "_chunk", "_first", "n_hours", F.col("cells.v").alias("_vals"))


def _window_rows(
    grid: DataFrame,
    keys: Sequence[str],
    value_col: str,
    span: int,
    drop_last: int,
    chunk_hours: int = WINDOW_CHUNK_HOURS,
) -> DataFrame:
    """One row per complete window: keys, _chunk, start_time and its ``span`` values.

    A window starting at position i covers i .. i + span - 1 and exists for
    0 <= i <= n - span - drop_last.  Windows holding a NULL are left out.
    Windows are slices of a chunk's values, one per exploded start offset.
    """
    keys = list(keys)
    chunk_hours = max(chunk_hours, span - 1)
    chunks = _chunks(grid, keys, value_col, span, chunk_hours)
    last_local = F.least(
        F.lit(chunk_hours - 1), F.col("n_hours") - span - drop_last - F.col("_chunk") * chunk_hours
    )
    starts = F.when(last_local >= 0, F.sequence(F.lit(0), last_local)).otherwise(F.array().cast("array<int>"))
    arrays = chunks.select(*keys, "_chunk", "_first", "_vals", F.explode(starts).alias("_o"))
    rows = arrays.select(
        *keys,
        "_chunk",
        F.timestamp_add("HOUR", F.col("_chunk") * chunk_hours + F.col("_o"), F.col("_first")).alias("start_time"),
        F.slice("_vals", F.col("_o") + 1, F.lit(span)).alias("v"),
    )
    return rows.where(F.size(F.array_compact("v")) == span)


def forecast_windows(
    grid: DataFrame,
    keys: Sequence[str],
    value_col: str = "tmp",
    w: int = 72,
    p: int = 24,
    include_last: bool = False,
    chunk_hours: int = WINDOW_CHUNK_HOURS,
) -> DataFrame:
    """Multi-step windows: ``w`` input hours and the ``p`` hours after them.

    By default the last complete window of a series is left out (96 hours give
    no window, 97 give one); ``include_last=True`` keeps it.
    """
    keys = list(keys)
    rows = _window_rows(grid, keys, value_col, w + p, 0 if include_last else 1, chunk_hours)
    return rows.select(
        *keys,
        "start_time",
        F.slice("v", 1, w).alias("features"),
        F.slice("v", w + 1, p).alias("label"),
    )


def one_step_windows(
    grid: DataFrame,
    keys: Sequence[str],
    value_col: str = "tmp",
    w: int = 72,
    chunk_hours: int = WINDOW_CHUNK_HOURS,
) -> DataFrame:
    """One-step windows: ``w`` input hours and the single next hour as label."""
    keys = list(keys)
    rows = _window_rows(grid, keys, value_col, w + 1, 0, chunk_hours)
    return rows.select(
        *keys,
        "start_time",
        F.slice("v", 1, w).alias("features"),
        F.col("v")[w].alias("label"),
    )


def ratio_cuts(n, ratios: Sequence[float]):
    """Cut positions ``round(n * cumsum(ratio / sum))``, half to even.

    The cumulative fractions are summed in floating point, left to right, so
    6:3:1 gives 0.6 and 0.8999999999999999; n = 15 then cuts at 9 and 13.
    Works on Python numbers and on Spark columns.
    """
    total = float(sum(ratios))
    fractions = []
    acc = 0.0
    for r in ratios[:-1]:
        acc += r / total
        fractions.append(acc)
    if isinstance(n, (int, float)):
        import numpy as np

        return [int(np.rint(n * f)) for f in fractions]
    return [F.rint(n * F.lit(f)).cast("bigint") for f in fractions]


def split_chunks(
    grid: DataFrame,
    keys: Sequence[str],
    value_col: str = "tmp",
    w: int = 72,
    p: int = 24,
    ratios: Sequence[float] = (6, 3, 1),
    include_last: bool = False,
    chunk_hours: int = WINDOW_CHUNK_HOURS,
) -> DataFrame:
    """Runs of hourly values with the forecast windows that start in them, split chronologically.

    A series' windows are numbered 0..n-1 in time order and cut by ``ratios``.
    ``grid`` is forward-filled, so only leading hours can be NULL, complete
    windows start at consecutive hours, and their numbers follow from the first
    hour with a value.  No window is built.

    Columns: keys, ``hour`` of the first value, ``vals``, ``number`` of the
    window starting there (negative before the first one), ``n``, and
    ``bounds``: windows of part k start at bounds[k] up to bounds[k + 1] - 1,
    counted in hours from ``hour``.
    """
    keys, span = list(keys), w + p
    chunk_hours = max(chunk_hours, span - 1)
    at = F.col("_chunk") * chunk_hours
    filled = F.size(F.array_compact("_vals"))
    lead = F.when(filled > 0, at + F.size("_vals") - filled)
    # One row per chunk reaches this window, not one per hour.
    chunks = _chunks(grid, keys, value_col, span, chunk_hours).withColumn(
        "_lead", F.min(lead).over(Window.partitionBy(*keys))
    )
    n = F.greatest(F.col("n_hours") - span + int(include_last) - F.col("_lead"), F.lit(0))
    numbered = chunks.where(F.col("_lead").isNotNull()).select(
        *keys,
        F.timestamp_add("HOUR", at, F.col("_first")).alias("hour"),
        F.col("_vals").alias("vals"),
        (at - F.col("_lead")).alias("number"),
        n.alias("n"),
    )
    cuts = [F.lit(0), *ratio_cuts(F.col("n"), list(ratios)), F.col("n")]
    inside = [F.least(F.greatest(c - F.col("number"), F.lit(0)), F.lit(chunk_hours)).cast("int") for c in cuts]
    return numbered.withColumn("bounds", F.array(*inside)).where(F.col("bounds")[0] < F.col("bounds")[len(cuts) - 1])


def split_windows(
    grid: DataFrame,
    keys: Sequence[str],
    value_col: str = "tmp",
    w: int = 72,
    p: int = 24,
    ratios: Sequence[float] = (6, 3, 1),
    names: Sequence[str] = ("train", "valid", "test"),
    include_last: bool = False,
    chunk_hours: int = WINDOW_CHUNK_HOURS,
) -> DataFrame:
    """Forecast windows with a chronological split label per series.

    Windows are numbered 0..n-1 in time order within their series; a window
    below the first cut is ``names[0]``, below the second ``names[1]``, and so
    on.  Output adds ``idx``, ``n`` and ``split`` to the window columns.  The
    grid must be forward-filled (see :func:`split_chunks`).
    """
    keys, bounds, o = list(keys), F.col("bounds"), F.col("_o")
    chunks = split_chunks(grid, keys, value_col, w, p, ratios, include_last, chunk_hours)
    rows = chunks.select("*", F.explode(F.sequence(bounds[0], bounds[len(names)] - 1)).alias("_o"))
    label = F.lit(names[-1])
    for k in range(len(names) - 1, 0, -1):
        label = F.when(o < bounds[k], F.lit(names[k - 1])).otherwise(label)
    return rows.select(
        *keys,
        F.timestamp_add("HOUR", o, F.col("hour")).alias("start_time"),
        F.slice("vals", o + 1, F.lit(w)).alias("features"),
        F.slice("vals", o + 1 + w, F.lit(p)).alias("label"),
        (F.col("number") + o).alias("idx"),
        "n",
        label.alias("split"),
    )


def latest_hours(clean: DataFrame, keys: Sequence[str], value_col: str, hours: int) -> DataFrame:
    """The last ``hours`` values of each series, oldest first, without building its hourly grid.

    ``clean`` has one row per key and whole hour.  Missing hours and values take
    the latest earlier value.  Series with fewer hours, or without a value for
    the first of them, are left out.  Columns: keys, ``newest`` hour, ``values``.
    """
    keys = list(keys)
    ends = clean.groupBy(*keys).agg(F.min("time").alias("_first"), F.max("time").alias("newest"))
    ends = ends.where(F.timestamp_diff("HOUR", F.col("_first"), F.col("newest")) >= hours - 1)
    rows = clean.select(*keys, "time", missing_to_null(value_col).alias("v")).where(F.col("v").isNotNull())
    aged = rows.join(ends, keys).withColumn("age", F.timestamp_diff("HOUR", F.col("time"), F.col("newest")))
    recent = F.col("age") < hours
    gathered = aged.groupBy(*keys, "newest").agg(
        F.array_sort(F.collect_list(F.when(recent, F.struct("age", "v")))).alias("cells"),
        F.max_by(F.when(~recent, F.col("v")), F.when(~recent, F.col("time"))).alias("before"),
    )
    value = lambda age: F.coalesce(F.get(F.filter("cells", lambda c: c["age"] >= age), F.lit(0))["v"], F.col("before"))
    values = F.transform(F.sequence(F.lit(hours - 1), F.lit(0)), value)
    return gathered.select(*keys, "newest", values.alias("values")).where(F.size(F.array_compact("values")) == hours)


def window_errors(pred_col: str = "prediction", label_col: str = "label"):
    """Per-window sums of absolute and squared errors and the step count."""
    diffs = F.zip_with(F.col(label_col), F.col(pred_col), lambda a, b: a - b)
    sae = F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + F.abs(d))
    sse = F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d)
    return sae.alias("_sae"), sse.alias("_sse"), F.size(diffs).alias("_steps")


def regression_metrics(df: DataFrame, keys: Sequence[str], pred_col: str = "prediction", label_col: str = "label"):
    """MAE, MSE and RMSE per key over all windows and steps, each step weighted equally."""
    keys = list(keys)
    sae, sse, steps = window_errors(pred_col, label_col)
    per = df.select(*keys, sae, sse, steps)
    out = per.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("windows"),
        (F.sum("_sae") / F.sum("_steps")).alias("mae"),
        (F.sum("_sse") / F.sum("_steps")).alias("mse"),
    )
    return out.withColumn("rmse", F.sqrt("mse"))


def persistence_prediction(features_col: str, p: int) -> F.Column:
    """Same-as-yesterday forecast: the last ``p`` input values, in order."""
    return F.slice(F.col(features_col), -p, p)
