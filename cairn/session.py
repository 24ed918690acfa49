"""Making the package importable on Python workers.

Grouped-map and batch functions defined in this package are pickled by
reference, so executors must be able to import it.  ``ship_package`` zips the
installed package once per Spark context and registers it with ``addPyFile``,
which distributes it to every executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED:
        return
    import cairn

    pkg_dir = os.path.dirname(os.path.abspath(cairn.__file__))
    out_dir = tempfile.mkdtemp(prefix="cairn-pkg-")
    archive = shutil.make_archive(
        os.path.join(out_dir, "cairn"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="cairn"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare_for_texts(spark: SparkSession) -> None:
    """Make a session ready for Python functions over long texts.

    Ships the package, and keeps Arrow batches small, since a batch of many long
    texts fills the memory that executors share with their Python workers.  A
    batch size that the session sets already stays.
    """
    ship_package(spark)
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if size not in spark.conf.getAll:
        spark.conf.set(size, 4 << 20)
