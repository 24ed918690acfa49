"""How the served models fare: outcomes, answer times, input skew and time in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def answer_times(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """(request_id, latency): milliseconds to the first answer that is not before the request."""
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    waited = responses.join(requests.select("request_id", "received_at"), "request_id").where("answered_at >= received_at")
    return waited.groupBy("request_id").agg((F.min(micros("answered_at") - micros("received_at")) / 1000).alias("latency"))


def latency_by_model(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Outcomes and answer times per model and day.

    ``requests`` has one row per request with the ``model_name`` it resolves to
    and its ``error``, if any.
    """
    timed = requests.join(answer_times(requests, responses), "request_id", "left")
    unknown = F.coalesce(F.col("error") == "unknown_model", F.lit(False))
    daily = timed.groupBy("model_name", F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("error").isNull()).alias("scored"),
        F.count_if(F.col("error").isNotNull() & ~unknown).alias("rejected"),
        F.count_if(unknown).alias("unknown_model"),
        F.count("latency").alias("answered"),
        F.avg("latency").alias("mean_latency_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency)").alias("p95_latency_ms"),
    )
    return daily.select(
        "model_name", "day", "requests", "scored", "rejected", "unknown_model",
        (F.col("rejected") / F.col("requests")).alias("rejected_rate"),
        (F.col("unknown_model") / F.col("requests")).alias("unknown_model_rate"),
        "answered", "mean_latency_ms", "p95_latency_ms",
    )


def input_skew(trained: DataFrame, sent: DataFrame, coded: Sequence[str], bins: int = 10) -> DataFrame:
    """How far the values that callers send each month lie from those a model was trained on.

    ``trained`` has (endpoint, feature, value, n) and ``sent`` also ``month``; n
    is how often a value occurs.  Values fall into ``bins`` equal intervals over
    the training range, the end bins taking what lies outside; each number is
    its own bin for the features in ``coded``.  ``distance`` is the largest
    difference between the shares of a bin, and ``outside`` counts sent values
    beyond the training range; both are NULL without training values.  Only
    counts per bin are shuffled.
    """
    feature = ["endpoint", "feature"]
    ranges = trained.groupBy(*feature).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("n").alias("train_n"))
    width, value = F.col("hi") - F.col("lo"), F.col("value")
    place = F.floor(F.lit(float(bins)) * (value - F.col("lo")) / F.nullif(width, F.lit(0.0)))
    inside = F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(place, F.lit(0)), F.lit(bins - 1))).cast("double")
    own = F.when(F.col("feature").isin(*coded), value).otherwise(inside)
    # One row per feature is sent to every task.
    binned = lambda rows: rows.join(F.broadcast(ranges), feature, "left").withColumn("bin", own)
    usual = binned(trained).groupBy(*feature, "bin").agg((F.sum("n") / F.first("train_n")).alias("share"))
    beyond = F.sum(F.when((value < F.col("lo")) | (value > F.col("hi")), F.col("n")).otherwise(0))
    counts = binned(sent).groupBy(*feature, "month", "bin").agg(F.sum("n").alias("n"), beyond.alias("beyond"))
    months = counts.groupBy(*feature, "month").agg(F.sum("n").alias("request_n"), F.sum("beyond").alias("beyond"))
    shares = counts.join(months.drop("beyond"), [*feature, "month"]).select(
        *feature, "month", "bin", (F.col("n") / F.col("request_n")).alias("share")
    )
    expected = months.join(usual, feature).select(*feature, "month", "bin", (-F.col("share")).alias("share"))
    gaps = shares.unionByName(expected).groupBy(*feature, "month", "bin").agg(F.abs(F.sum("share")).alias("gap"))
    distances = gaps.groupBy(*feature, "month").agg(F.max("gap").alias("distance"))
    known = F.col("train_n").isNotNull()
    return months.join(distances, [*feature, "month"]).join(F.broadcast(ranges), feature, "left").select(
        *feature,
        "month",
        F.coalesce("train_n", F.lit(0)).cast("bigint").alias("train_n"),
        F.col("request_n").cast("bigint").alias("request_n"),
        F.when(known, F.col("distance")).alias("distance"),
        F.when(known, F.col("beyond")).cast("bigint").alias("outside"),
    )


def memory_plan(requests: DataFrame, hold_seconds: Sequence[int]) -> DataFrame:
    """Loads and time in memory of each model if it is dropped after so many idle seconds.

    ``requests`` has one row per request with its ``model_name`` and
    ``received_at``.  The request before each day's first comes from a summary
    of days, so the requests of a busy model are sorted day by day.
    """
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    arrivals = requests.groupBy("model_name", micros.alias("at"), F.to_date("received_at").alias("day")).agg(F.count("*").alias("n"))
    days = arrivals.groupBy("model_name", "day").agg(F.max("at").alias("last"))
    days = days.select("model_name", "day", F.lag("last").over(Window.partitionBy("model_name").orderBy("day")).alias("before"))
    earlier = F.lag("at").over(Window.partitionBy("model_name", "day").orderBy("at"))
    gaps = arrivals.withColumn("earlier", earlier).join(days, ["model_name", "day"])
    gaps = gaps.select("model_name", "n", (F.col("at") - F.coalesce("earlier", "before")).alias("gap"))
    hold = F.col("hold_seconds").cast("bigint") * 1_000_000
    held = gaps.select("*", F.explode(F.array(*[F.lit(h) for h in hold_seconds])).alias("hold_seconds"))
    # Before each request but the first, the model stayed until then or was dropped; after the last it stays on.
    return held.groupBy("model_name", "hold_seconds").agg(
        F.sum("n").alias("requests"),
        F.count_if(F.col("gap").isNull() | (F.col("gap") > hold)).alias("loads"),
        (F.sum(F.when(F.col("gap") < hold, F.col("gap")).otherwise(hold)) / 1e6).alias("loaded_seconds"),
    )
