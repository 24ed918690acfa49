"""Reading the project's Parquet tables and resolving the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Reading stays lazy, so column pruning and filters reach the Parquet scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(at)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Lineage cuts, saved models, run logs and stream checkpoints live under
    ``spark.checkpoint.dir`` so that every executor sees them and they outlive
    lost executors.  Only a local-mode session without that setting gets a
    fresh private folder, which is then registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="cairn-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    path = "/".join([base.rstrip("/"), *parts]) if parts else base
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, empty folder below :func:`work_dir`, unique to this call."""
    base = work_dir(spark, *parts)
    if base.startswith("file:") or "://" not in base:
        local = base[len("file:"):] if base.startswith("file:") else base
        return tempfile.mkdtemp(prefix="run-", dir=local)
    import uuid

    return f"{base}/run-{uuid.uuid4().hex}"
