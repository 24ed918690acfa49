"""Round trips of the scans and snapshot writers."""

import os
import tempfile

from pyspark.sql import functions as F

from cairn.sources import io


def test_csv_round_trip(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "insurance.parquet"))
    out = tempfile.mkdtemp(prefix="run-csv-") + "/ins"
    df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(out)
    back = io.csv_scan(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_upsert_updates_chosen_columns_and_inserts(spark):
    cur = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y")], "k string, score double, note string")
    chg = spark.createDataFrame([("a", 0.5, "new"), ("c", 3.0, "z")], "k string, score double, note string")
    got = {r.k: (r.score, r.note) for r in io.upsert(cur, chg, ["k"], ["score"]).collect()}
    assert got == {"a": (0.5, "x"), "b": (2.0, "y"), "c": (3.0, "z")}
    again = {r.k: (r.score, r.note) for r in io.upsert(io.upsert(cur, chg, ["k"], ["score"]), chg, ["k"], ["score"]).collect()}
    assert again == got


def test_purge_removes_finished(spark):
    cur = spark.createDataFrame([(1, "e1"), (2, "e2"), (3, "e1")], "id long, experiment_name string")
    done = spark.createDataFrame([("e1",)], "experiment_name string")
    assert [r.id for r in io.purge(cur, done, ["experiment_name"]).collect()] == [2]


def test_partitioned_append(spark):
    path = tempfile.mkdtemp(prefix="run-app-") + "/obs"
    df = spark.createDataFrame([("s", "2024-01-01 01:00:00"), ("s", "2024-01-02 01:00:00")], "station string, time string")
    df = df.withColumn("time", F.col("time").cast("timestamp_ntz"))
    io.append_partitioned(df, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("day=")) == ["day=2024-01-01", "day=2024-01-02"]
