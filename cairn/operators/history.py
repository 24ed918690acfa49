"""Stored weather history over time: what a past job could read, and repairs from pages fetched since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import hour_of, missing_to_null
from cairn.operators.timeseries import missing_hours
from cairn.operators.weather import FEATURES, clean_history, label_new_rows


def readable_at_start(runs: DataFrame, obs: DataFrame) -> DataFrame:
    """What each run could read of ``obs`` when it started, and how much of that has another temperature now.

    Every load adds to the number of stations, hours and differing values.  The
    runs are sorted in among the loads, and each takes the sums up to its start:
    no run is joined with the history.  Sums are carried from day to day, so
    that days are sorted apart.
    """
    hour = Window.partitionBy("station", "time")
    tmp = missing_to_null("tmp")
    loads = obs.groupBy("station", "time", "loaded_at").agg(F.max(tmp).alias("tmp"))
    now = F.last("tmp").over(hour.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    differs = (~F.col("tmp").eqNullSafe(F.col("now"))).cast("int")
    steps = loads.withColumn("now", now).withColumn("differs", differs)
    before = F.lag("differs").over(hour.orderBy("loaded_at"))
    steps = steps.select("time", "loaded_at", F.isnull(before).cast("int").alias("hours"), (F.col("differs") - F.coalesce(before, F.lit(0))).alias("changed"))
    stations = obs.groupBy("station").agg(F.min("loaded_at").alias("loaded_at")).groupBy("loaded_at").agg(F.count("*").alias("stations"))
    sums = steps.groupBy("loaded_at").agg(F.sum("hours").alias("hours"), F.sum("changed").alias("changed"), F.max("time").alias("newest"))
    counted = ["stations", "hours", "changed"]
    events = sums.join(stations, "loaded_at", "left").withColumnRenamed("loaded_at", "at")
    events = events.unionByName(runs.select("run_id", "experiment", F.col("started_at").alias("at")), allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("at"))

    def so_far(window: Window) -> list:
        return [F.sum(c).over(window).alias(f"_{c}") for c in counted] + [F.max("newest").over(window).alias("_newest")]

    days = events.groupBy("day").agg(*[F.sum(c).alias(c) for c in counted], F.max("newest").alias("newest"))
    earlier = days.select("day", *so_far(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)))
    # Loads come before runs of the same moment.
    today = Window.partitionBy("day").orderBy("at", F.col("run_id").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = events.select("run_id", "experiment", "at", "day", *[c.alias(f"{n}") for c, n in zip(so_far(today), [*counted, "newest"], strict=True)])
    total = lambda c: (F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).cast("bigint").alias(c)
    return own.where(F.col("run_id").isNotNull()).join(earlier, "day").select(
        "run_id", "experiment", F.col("at").alias("started_at"),
        total("stations"), total("hours"), F.greatest("newest", "_newest").alias("newest"), total("changed"),
    )


def repairs(flat: DataFrame, obs: DataFrame) -> DataFrame:
    """Hours of the history to insert or update from fetched pages, and those to fetch again.

    ``flat`` holds the fetched hours with their page's ``fetched_at``.  'insert'
    fills a gap; 'update' takes over values fetched after the stored ones that
    differ from them; 'request' is an hour still missing.  Columns: station,
    time, action, the values after the repair, and ``fetched_at``.
    """
    keys = ["station", "time"]
    labelled = label_new_rows(flat, obs)
    insert = labelled.where(F.col("status") == "late").select(*keys, F.lit("insert").alias("action"), *FEATURES, "fetched_at")
    kept = clean_history(obs).select(*keys, "loaded_at", *[F.col(c).alias(f"_{c}") for c in FEATURES])
    changed = F.lit(False)
    for c in FEATURES:
        changed = changed | (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}")))
    update = flat.join(kept, keys).where((F.col("fetched_at") > F.col("loaded_at")) & changed).select(
        *keys, F.lit("update").alias("action"), *[F.coalesce(c, f"_{c}").alias(c) for c in FEATURES], "fetched_at"
    )
    hours = F.explode(F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 HOUR"))).alias("time")
    request = missing_hours(obs, ["station"]).select("station", hours)
    request = request.join(insert.select("station", hour_of("time").alias("time")), keys, "left_anti").withColumn("action", F.lit("request"))
    return insert.unionByName(update).unionByName(request, allowMissingColumns=True)


def repaired(obs: DataFrame, found: DataFrame) -> DataFrame:
    """The history with the repaired hours added as later loads; all stored rows stay as they are."""
    rows = found.where(F.col("action") != "request").withColumnRenamed("fetched_at", "loaded_at").drop("action")
    return obs.unionByName(rows, allowMissingColumns=True)
