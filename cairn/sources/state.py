"""Tables that change together.

A state is a folder of numbered pointer files.  Each one names the folder of
every table's current snapshot.  A change writes the new snapshots first, which
nobody reads yet, and then the next pointer file, which makes all of them visible
at once.  A job that stops halfway leaves the state as it was, and of two jobs
that change the same version only the first succeeds.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cairn.sources.io import write_snapshot

POINTERS = "versions"


class State:
    """The tables below ``root``, on any file system that Spark can write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _context(self):
        """The root's file system, and a function from text to its paths."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path
        uri = path(self.root).toUri()
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        files = jvm.org.apache.hadoop.fs.FileContext
        return files.getFileContext(uri, conf) if uri.getScheme() else files.getFileContext(conf), path

    def version(self) -> int:
        """The newest version's number; -1 for a state without tables."""
        files, path = self._context()
        folder = path(f"{self.root}/{POINTERS}")
        if not files.util().exists(folder):
            return -1
        names = [f.getPath().getName() for f in files.util().listStatus(folder)]
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=-1)

    def paths(self, version: int | None = None) -> dict[str, str]:
        """The snapshot folder of every table."""
        version = self.version() if version is None else version
        if version < 0:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/{POINTERS}/{version:012d}.json", wholetext=True).first()[0])

    def read(self, name: str) -> DataFrame:
        """A table's current snapshot; later changes don't alter what was read."""
        return self.spark.read.parquet(self.paths()[name])

    def point(self, paths: dict[str, str], after: int) -> int:
        """Make ``paths`` the version that follows ``after``; fails if there is one already."""
        files, path = self._context()
        jvm, gateway = self.spark._jvm, self.spark.sparkContext._gateway
        flags = jvm.java.util.EnumSet.of(jvm.org.apache.hadoop.fs.CreateFlag.CREATE)
        parents = gateway.new_array(jvm.org.apache.hadoop.fs.Options.CreateOpts, 1)
        parents[0] = jvm.org.apache.hadoop.fs.Options.CreateOpts.createParent()
        draft = path(f"{self.root}/{POINTERS}/.{uuid.uuid4().hex}")
        out = files.create(draft, flags, parents)
        out.write(json.dumps(paths, sort_keys=True).encode())
        out.close()
        plain = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)  # no overwriting
        files.rename(draft, path(f"{self.root}/{POINTERS}/{after + 1:012d}.json"), plain)
        return after + 1

    def change(self, job: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]) -> int:
        """Replace the tables that ``job`` returns, all at once, and return the version.

        ``job`` gets the current tables.  If it returns none, nothing is written.
        """
        version = self.version()
        paths = self.paths(version)
        changes = job({name: self.spark.read.parquet(p) for name, p in paths.items()})
        if not changes:
            return version
        written = {name: write_snapshot(df, f"{self.root}/{name}/{uuid.uuid4().hex}") for name, df in changes.items()}
        return self.point(paths | written, version)


def state_of(spark: SparkSession, root: str, tables: dict[str, str]) -> State:
    """The state at ``root``; a new one starts with the tables at the given paths, which are only read."""
    state = State(spark, root)
    if state.version() < 0:
        state.point(tables, -1)
    return state
