"""Column profiles, inferred constraints, constraint checks and the drift gate.

History and new batches are compared feature by feature.  Every operator works
on the long form ``(keys..., feature, value)`` produced by :func:`to_long`, so
any set of numeric columns and any grouping keys can be profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import missing_to_null


def to_long(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot ``features`` into ``(keys..., feature, value)``; NaN becomes NULL."""
    cast = df.select(*keys, *[missing_to_null(F.col(c).cast("double")).alias(c) for c in features])
    return cast.unpivot(list(keys), list(features), "feature", "value")


def profile(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Exact profile per key and feature.

    rows, missing (NULL or NaN), and over non-missing values: zeros, mean,
    population stddev, min, lower median, max and distinct count.

    Values are first counted per distinct value (a map-side combined
    aggregation), so the sorted pass that finds the median runs over distinct
    values, not rows, and spills like any window if a group is large.
    """
    keys = list(keys)
    grp = keys + ["feature"]
    counts = to_long(df, keys, features).groupBy(*grp, "value").agg(F.count(F.lit(1)).alias("c"))
    present = F.col("value").isNotNull()
    whole = Window.partitionBy(*grp)
    ordered = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    withcum = (
        counts.withColumn("_n", F.sum(F.when(present, F.col("c")).otherwise(0)).over(whole))
        .withColumn("_s", F.sum(F.when(present, F.col("value") * F.col("c"))).over(whole))
        .withColumn("_cum", F.sum(F.when(present, F.col("c")).otherwise(0)).over(ordered))
    )
    mean = F.col("_s") / F.col("_n")
    out = withcum.groupBy(*grp).agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(~present, F.col("c")).otherwise(0)).alias("missing"),
        F.sum(F.when(present & (F.col("value") == 0.0), F.col("c")).otherwise(0)).alias("zeros"),
        F.first("_n").alias("_n"),
        F.first(mean).alias("mean"),
        F.sum(F.when(present, F.col("c") * (F.col("value") - mean) * (F.col("value") - mean))).alias("_ss"),
        F.min("value").alias("min"),
        F.min(F.when(present & (2 * F.col("_cum") >= F.col("_n")), F.col("value"))).alias("median"),
        F.max("value").alias("max"),
        F.count("value").alias("distinct"),
    )
    has = F.col("_n") > 0
    return out.select(
        *grp,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("missing").cast("bigint").alias("missing"),
        F.when(has, F.col("zeros")).cast("bigint").alias("zeros"),
        F.when(has, F.col("mean")).alias("mean"),
        F.when(has, F.sqrt(F.col("_ss") / F.col("_n"))).alias("stddev"),
        "min",
        "median",
        "max",
        F.when(has, F.col("distinct")).cast("bigint").alias("distinct"),
    )


def profile_approx(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    quantiles: Sequence[float] = (0.05, 0.5, 0.95),
    accuracy: int = 10000,
    rsd: float = 0.01,
) -> DataFrame:
    """Sketch-based profile: approximate quantiles and distinct counts.

    ``percentile_approx`` keeps a rank error below ``1/accuracy`` and the
    HyperLogLog++ sketch has relative standard deviation ``rsd``; both merge
    map-side, so no group is ever gathered in one place.
    """
    keys = list(keys)
    grp = keys + ["feature"]
    long = to_long(df, keys, features)
    q = F.percentile_approx("value", list(quantiles), accuracy)
    out = long.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        q.alias("_q"),
        F.approx_count_distinct("value", rsd).alias("_d"),
        F.count("value").alias("_n"),
    )
    names = [f"q{int(round(x * 100)):02d}" for x in quantiles]
    has = F.col("_n") > 0
    return out.select(
        *grp,
        "rows",
        "missing",
        *[F.when(has, F.col("_q")[i]).alias(n) for i, n in enumerate(names)],
        F.when(has, F.col("_d")).cast("bigint").alias("distinct_approx"),
    )


def below_mark(df: DataFrame, keys: Sequence[str], time_col: str = "time") -> DataFrame:
    """Rows strictly older than their key's newest time: the comparison baseline."""
    keys = list(keys)
    marks = df.groupBy(*keys).agg(F.max(time_col).alias("_mark"))
    return df.join(marks, keys).where(F.col(time_col) < F.col("_mark")).drop("_mark")


def infer_constraints(baseline: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per key and feature: type, whether the value is always present, and its range."""
    keys = list(keys)
    long = to_long(baseline, keys, features)
    return long.groupBy(*keys, "feature").agg(
        F.lit("double").alias("type"),
        (F.count_if(F.col("value").isNull()) == 0).alias("required"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def check_constraints(
    batch: DataFrame, constraints: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Anomalies of a batch against constraints, counted per key, feature and kind.

    Kinds: 'unexpected_null', 'below_min', 'above_max', and 'no_baseline' (with
    feature '*') for batch rows whose key has no constraints at all.
    """
    keys = list(keys)
    known = constraints.select(*keys).distinct().withColumn("_known", F.lit(True))
    tagged = batch.join(known, keys, "left")
    no_base = (
        tagged.where(F.col("_known").isNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(*keys, F.lit("*").alias("feature"), F.lit("no_baseline").alias("anomaly"), "rows")
    )
    long = to_long(tagged.where(F.col("_known")), keys, features).join(constraints, keys + ["feature"])
    v = F.col("value")
    anomaly = (
        F.when(v.isNull() & F.col("required"), F.lit("unexpected_null"))
        .when(v < F.col("min"), F.lit("below_min"))
        .when(v > F.col("max"), F.lit("above_max"))
    )
    found = (
        long.select(*keys, "feature", anomaly.alias("anomaly"))
        .where(F.col("anomaly").isNotNull())
        .groupBy(*keys, "feature", "anomaly")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return found.unionByName(no_base)


def value_counts(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(keys..., feature, value, c): occurrences of each value; a missing value counts 0."""
    return to_long(df, keys, features).groupBy(*keys, "feature", "value").agg(F.count("value").alias("c"))


def drift_distances(
    batch: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    bins: int = 10,
) -> DataFrame:
    """How far a batch's value shares lie from the baseline's, per key and feature.

    Bins are ``bins`` equal-width intervals on the baseline [min, max] (one bin
    when min = max); values outside are clamped to the end bins.  ``distance``
    is the largest absolute difference between the shares of a bin, NULL when a
    side has no values.  ``usual`` is the largest such difference between the
    baseline and one ``day`` of it, leaving out its first and last day; it is 0
    without such days.  One row per key of the batch and feature.
    """
    return drift_from_counts(batch, value_counts(baseline, [*keys, "day"], features), keys, features, bins)


def drift_from_counts(
    batch: DataFrame,
    base_vals: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    bins: int = 10,
) -> DataFrame:
    """:func:`drift_distances` with the baseline given as value counts per day, so it can be kept incrementally.

    Both sides become one histogram per day before anything is compared, so the
    final window sees a row per key, feature and day, however many values there are.
    """
    keys = list(keys)
    grp = keys + ["feature"]
    base = base_vals.join(batch.select(*keys).distinct(), keys, "left_semi")
    ranges = base.groupBy(*grp).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    fresh = value_counts(batch, keys, features).withColumn("day", F.lit(None).cast("date"))
    sides = base.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))
    width = F.col("hi") - F.col("lo")
    raw = F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / F.nullif(width, F.lit(0.0)))
    place = F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    placed = sides.join(ranges, grp, "left").withColumn("bin", F.when(F.col("value").isNotNull() & width.isNotNull(), place))
    days = placed.groupBy(*grp, "fresh", "day").agg(
        F.sum("c").alias("n"),
        *[F.sum(F.when(F.col("bin") == i, F.col("c")).otherwise(0)).alias(f"b{i}") for i in range(bins)],
    )
    whole = Window.partitionBy(*grp)
    stored = lambda c: F.sum(F.when(~F.col("fresh"), F.col(c)).otherwise(0)).over(whole)
    days = days.select(
        "*",
        stored("n").alias("baseline_n"),
        *[stored(f"b{i}").alias(f"all{i}") for i in range(bins)],
        F.min("day").over(whole).alias("first_day"),
        F.max("day").over(whole).alias("last_day"),
    )
    share = lambda c, n: F.col(c) / F.nullif(F.col(n), F.lit(0))
    gaps = [F.abs(share(f"b{i}", "n") - share(f"all{i}", "baseline_n")) for i in range(bins)]
    inner = ~F.col("fresh") & (F.col("day") > F.col("first_day")) & (F.col("day") < F.col("last_day"))
    return days.withColumn("gap", F.array_max(F.array(*gaps))).groupBy(*grp).agg(
        F.max("baseline_n").cast("bigint").alias("baseline_n"),
        F.max(F.when(F.col("fresh"), F.col("n"))).cast("bigint").alias("batch_n"),
        F.max(F.when(F.col("fresh"), F.col("gap"))).alias("distance"),
        F.coalesce(F.max(F.when(inner, F.col("gap"))), F.lit(0.0)).alias("usual"),
    )


def drift_gate(distances: DataFrame, keys: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """Add ``rejected``: true on every row of a key when a distance exceeds the usual one by over ``threshold``."""
    keys = list(keys)
    verdict = distances.groupBy(*keys).agg(
        F.coalesce(F.bool_or(F.col("distance") > F.col("usual") + F.lit(threshold)), F.lit(False)).alias("rejected")
    )
    return distances.join(verdict, keys)
