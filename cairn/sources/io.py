"""Scans and sinks: JDBC and CSV sources, appends, keyed upserts and purges as snapshots.

Tables in a lake are not updated in place.  An upsert or purge reads the
current snapshot, computes the next one as a DataFrame and writes it to a new
path; readers switch to the new path once it is complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.tables import fresh_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a database table, or a query in parentheses, in parallel ranges of ``partition_column``.

    Filters and column selections on the result are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def csv_scan(spark: SparkSession, uri: str | list[str], schema: T.StructType | str, header: bool = True, sep: str = ",") -> DataFrame:
    """CSV with a declared schema; the URI scheme picks the file system (local, HDFS, object stores)."""
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(uri)
    )


def append_partitioned(df: DataFrame, path: str, time_col: str = "time", partition: str = "day") -> None:
    """Append rows to a Parquet table partitioned by the date of ``time_col``."""
    df.withColumn(partition, F.to_date(time_col)).write.mode("append").partitionBy(partition).parquet(path)


def upsert(
    current: DataFrame, changes: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """The next snapshot: ``update_cols`` take the change's value where the key exists, new keys are inserted.

    Columns outside ``update_cols`` keep their stored values for existing keys.
    """
    keys = list(keys)
    cols = current.columns
    c = current.withColumn("_stored", F.lit(True)).alias("c")
    n = changes.alias("n")
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
    j = c.join(n, cond, "full_outer")
    has_new = F.lit(True)
    for k in keys:
        has_new = has_new & F.col(f"n.{k}").isNotNull()
    out = []
    for col in cols:
        if col in keys:
            out.append(F.coalesce(F.col(f"c.{col}"), F.col(f"n.{col}")).alias(col))
        elif col in update_cols and col in changes.columns:
            out.append(F.when(has_new, F.col(f"n.{col}")).otherwise(F.col(f"c.{col}")).alias(col))
        elif col in changes.columns:
            out.append(F.when(F.col("c._stored"), F.col(f"c.{col}")).otherwise(F.col(f"n.{col}")).alias(col))
        else:
            out.append(F.col(f"c.{col}").alias(col))
    return j.select(*out)


def purge(current: DataFrame, finished: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The next snapshot without the rows whose keys appear in ``finished``."""
    return current.join(finished.select(*keys).distinct(), list(keys), "left_anti")


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a snapshot to a path that must not exist yet; returns the path."""
    df.write.mode("errorifexists").parquet(path)
    return path


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query that runs inside, as soon as it is done."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def saved(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, cutting its lineage.

    Its shuffle files are no longer needed then, and are removed.
    ``options`` are those of the Parquet writer.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "saved")
    with shuffles_removed(spark):
        df.write.mode("overwrite").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(rows: DataFrame, name: str, path: str | None = None) -> str:
    """Write rows that a job can't use, with their reason, and return where: ``path``, or a new quarantine folder."""
    return write_snapshot(rows, path or f"{fresh_dir(rows.sparkSession, 'quarantine')}/{name}")
