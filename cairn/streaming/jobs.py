"""Structured Streaming jobs: request volume, live leaderboard, gated ingest and scoring.

Every job reads its source with ``readStream`` and a declared schema, keeps a
checkpoint so a restart resumes where it stopped, and writes through
``foreachBatch`` into folders keyed by the micro-batch id, so replaying a batch
overwrites its own output instead of adding to it.  Readers take the latest
version per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.columns import hour_of
from cairn.operators import runs as run_ops, weather
from cairn.sources.io import shuffles_removed
from cairn.streaming.gate import VERDICT_SCHEMA, judge_polls

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("req_date", T.StringType()),
        T.StructField("start_hh", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _exists(path: str, spark: SparkSession | None = None) -> bool:
    """Whether ``path`` exists, on any Hadoop-supported file system."""
    spark = spark or SparkSession.getActiveSession()
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _stream_reader(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None):
    """A file stream over ``source``: a folder of Parquet files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = _local(source)
    if "://" not in source and os.path.isfile(local):
        # The file source lists folders; a glob that matches only this file
        # makes a single file a valid source.
        source = source[:-1] + "[" + source[-1] + "]"
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def request_volume(
    spark: SparkSession,
    source: str,
    out_dir: str,
    lateness: str = "12 hours",
    max_files: int | None = None,
    schema: T.StructType = REQUEST_SCHEMA,
) -> None:
    """Run the hourly request-volume stream over ``source`` until it is drained.

    State is one count per (endpoint, hour, request_id) and is dropped once
    the watermark (newest time seen minus ``lateness``) passes its hour.
    Updated counts of each micro-batch go to ``<out_dir>/counts/batch=<id>``.
    """
    stream = _stream_reader(spark, source, schema, max_files)
    events = stream.select(
        "endpoint", "request_id", hour_of("received_at").alias("hour"),
        hour_of("received_at").cast("timestamp").alias("event_time"),  # one window for each local hour in any zone
    ).withWatermark("event_time", lateness)
    counts = events.groupBy(
        "endpoint", "request_id", "hour", F.window("event_time", "1 hour").alias("w")
    ).agg(F.count(F.lit(1)).alias("deliveries"))
    sink = f"{out_dir}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.drop("w").write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def request_volume_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hourly request and delivery counts from the stream's output."""
    sink = f"{out_dir}/counts"
    if not _exists(sink):
        return spark.createDataFrame([], "endpoint string, hour timestamp_ntz, requests bigint, deliveries bigint")
    c = spark.read.parquet(sink)
    latest = c.groupBy("endpoint", "hour", "request_id").agg(F.max_by("deliveries", "batch").alias("deliveries"))
    return latest.groupBy("endpoint", "hour").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("deliveries").cast("bigint").alias("deliveries")
    )


def live_leaderboard(
    spark: SparkSession,
    source: str,
    out_dir: str,
    k: int = 3,
    metric: str = "mae",
    max_files: int | None = None,
) -> None:
    """Run the leaderboard stream: after each micro-batch, the top k per experiment.

    The retained state is at most k rows per experiment: each batch's usable
    runs are merged with the previous leaderboard and cut back to k.
    """
    schema = spark.read.parquet(source).schema
    stream = _stream_reader(spark, source, schema, max_files)
    boards = f"{out_dir}/boards"

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = run_ops.top_k_runs(batch, k, metric)
        prev_ids = []
        if _exists(boards):
            prev = spark.read.parquet(boards).where(F.col("batch") < batch_id)
            prev_ids = [r[0] for r in prev.agg(F.max("batch")).collect() if r[0] is not None]
        if prev_ids:
            last = spark.read.parquet(boards).where(F.col("batch") == prev_ids[0]).select(*fresh.columns)
            fresh = fresh.unionByName(last)
        w = Window.partitionBy("experiment").orderBy("score", "run_id")
        top = fresh.dropDuplicates(["experiment", "run_id"]).withColumn("rank", F.row_number().over(w)).where(
            F.col("rank") <= k
        )
        top.write.mode("overwrite").parquet(f"{boards}/batch={batch_id}")

    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def leaderboard_result(spark: SparkSession, out_dir: str) -> DataFrame:
    boards = f"{out_dir}/boards"
    if not _exists(boards):
        return spark.createDataFrame([], "experiment string, rank int, run_id string, score double")
    b = spark.read.parquet(boards)
    last = b.agg(F.max("batch")).first()[0]
    return b.where(F.col("batch") == last).select("experiment", F.col("rank").cast("int"), "run_id", "score")


ROW_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType()) for c in weather.FEATURES],
        T.StructField("malformed", T.IntegerType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("disposition", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("gate", T.LongType()),
    ]
)


def _rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every flattened row the ingest judged, with its gate, poll and disposition."""
    path = f"{out_dir}/rows"
    if not _exists(path, spark):
        return spark.createDataFrame([], ROW_SCHEMA)
    return spark.read.schema(ROW_SCHEMA).option("basePath", path).parquet(path)


def _history(spark: SparkSession, obs: DataFrame, out_dir: str, gate: int) -> DataFrame:
    """Stored rows and those accepted by the gates before ``gate``."""
    cols = ["station", "time", *weather.FEATURES]
    appended = _rows(spark, out_dir).where((F.col("disposition") == "accepted") & (F.col("gate") < gate))
    return obs.select(*cols).unionByName(appended.select(*cols))


def weather_ingest(
    spark: SparkSession,
    source: str,
    obs: DataFrame,
    out_dir: str,
    threshold: float = 0.01,
    max_files: int | None = None,
) -> None:
    """Run the gated ingest stream over landing pages until drained.

    The stream only stages pages.  Once it is drained, the staged polls of each
    station are gated in poll_id order, because a poll that passes moves the
    mark the next one is compared with.  A poll's pages may therefore come in
    any number of files and micro-batches; pages that arrive after their poll
    was gated are judged in the next run.
    """
    stream = _stream_reader(spark, source, PAGE_SCHEMA, max_files)

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/pages/batch={batch_id}")

    q = (
        stream.writeStream.foreachBatch(stage)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    _gate_staged(spark, obs, out_dir, threshold)


def _gate_staged(spark: SparkSession, obs: DataFrame, out_dir: str, threshold: float) -> None:
    """Gate all staged pages that no earlier run has gated.

    Each run fixes its micro-batches in ``gates/gate=<n>`` first, so a run that
    was cut off is finished with the same pages before new ones are judged.
    """
    if not _exists(f"{out_dir}/pages", spark):
        return
    schema = T.StructType([*PAGE_SCHEMA.fields, T.StructField("batch", T.LongType())])
    pages = spark.read.schema(schema).parquet(f"{out_dir}/pages")
    gate = 0
    while _exists(f"{out_dir}/gates/gate={gate}/_SUCCESS", spark):
        if not _exists(f"{out_dir}/gated/gate={gate}/_SUCCESS", spark):
            _gate(spark, pages, obs, out_dir, gate, threshold)
        gate += 1
    new = pages.select("batch").distinct()
    if gate:
        new = new.join(spark.read.parquet(f"{out_dir}/gates").select("batch"), "batch", "left_anti")
    if not new.isEmpty():
        new.write.mode("overwrite").parquet(f"{out_dir}/gates/gate={gate}")
        _gate(spark, pages, obs, out_dir, gate, threshold)


def _gate(spark: SparkSession, pages: DataFrame, obs: DataFrame, out_dir: str, gate: int, threshold: float) -> None:
    """Gate the polls of one fixed set of micro-batches and set bad pages aside.

    Writes the drift distances and every row under its poll and disposition:
    'accepted', 'late' (at or before the mark) or 'rejected_batch'.  All folders
    are named by the gate, so a replay overwrites them.  Rows are dealt by their
    poll first, so that a task writes files for a few polls, not for all.
    """
    batches = spark.read.parquet(f"{out_dir}/gates/gate={gate}")
    batch = pages.join(batches, "batch", "left_semi").drop("batch")
    weather.parse_pages(batch).where(~F.col("good")).select(
        "poll_id", "station", "page_id", "req_date", "http_status", F.lit("bad_page").alias("reason")
    ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/bad_pages/gate={gate}")
    flat = weather.flatten_pages(batch, ("poll_id",)).persist()
    path = f"{out_dir}/verdicts/gate={gate}"
    judge_polls(flat, _history(spark, obs, out_dir, gate), threshold).write.mode("overwrite").parquet(path)
    verdicts = spark.read.schema(VERDICT_SCHEMA).parquet(path)
    verdicts.select("poll_id", "station", "rejected", F.explode("distances").alias("d")).select(
        "poll_id", "station", "d.*", "rejected"
    ).hint("rebalance", "poll_id").write.mode("overwrite").partitionBy("poll_id").parquet(f"{out_dir}/drift/gate={gate}")
    loaded = batch.groupBy("page_id").agg(F.max("fetched_at").alias("loaded_at"))
    disposition = (
        F.when(F.col("time") <= F.col("mark"), F.lit("late"))
        .when(F.col("rejected"), F.lit("rejected_batch"))
        .otherwise(F.lit("accepted"))
    )
    flat.join(verdicts, ["poll_id", "station"]).join(loaded, "page_id", "left").select(
        "station", "time", *weather.FEATURES, "malformed", "page_id", "loaded_at", "poll_id", disposition.alias("disposition")
    ).hint("rebalance", "poll_id").write.mode("overwrite").partitionBy("poll_id", "disposition").parquet(f"{out_dir}/rows/gate={gate}")
    flat.unpersist()
    batches.write.mode("overwrite").parquet(f"{out_dir}/gated/gate={gate}")


def ingest_appended(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted rows with their poll and load time, as appended to history."""
    return _rows(spark, out_dir).where(F.col("disposition") == "accepted").drop("disposition", "gate")


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows set aside by the ingest: late rows and rows of rejected batches, with the reason."""
    return _rows(spark, out_dir).where(F.col("disposition") != "accepted").drop("gate").withColumnRenamed("disposition", "reason")


def ingest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows the ingest appended: the flatten columns plus page and poll ids."""
    cols = ["station", "time", *weather.FEATURES, "malformed", "page_id", "poll_id"]
    return ingest_appended(spark, out_dir).select(*cols)


def stream_scoring(
    spark: SparkSession,
    source: str,
    out_dir: str,
    score_batch,
    max_files: int | None = None,
) -> None:
    """Score requests as they arrive; ``score_batch(df)`` resolves champions afresh per batch.

    Re-reading the registry in every micro-batch is what lets a newly promoted
    champion serve from the next batch on.
    """
    stream = _stream_reader(spark, source, REQUEST_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_batch(batch)
        with shuffles_removed(scored.sparkSession):  # else a long stream fills the disk
            scored.write.mode("overwrite").parquet(f"{out_dir}/scored/batch={batch_id}")

    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
