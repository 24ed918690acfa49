"""Find every fixed-length window of a corpus that also occurs earlier.

Shuffling a row for each window would move many times the corpus.  Instead each
window is filed under its *core*: the lowest-hashed shorter window inside it.
Equal windows have equal cores, and neighbouring windows mostly share one, so a
run of windows becomes one row:

1. count the runs of each core; a core that occurs once has no repeated window;
2. among the others, runs of equal content repeat as a whole, and all but the
   earliest are spans to remove;
3. where one core has runs of different content, hash the single windows of each
   earliest run and look for earlier equals.

Counting is combined before each shuffle and joins have plain keys, so adaptive
execution can split a content that a large part of the corpus shares.  Contents
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import flat, pair, portions, stretches
from cairn.sources.io import saved

#: For symbols lo to hi: names of all cores, and a function that names the windows at given places.
Names = Callable[[int, int], tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]]
#: From a column's bytes and offsets to its symbols' offsets and names.
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, Names]]

_LOW = np.uint64(0xFFFFFFFF)


def sampled(key: Column | str, share: float) -> Column:
    """True for about ``share`` of all values of ``key``, however small the share is."""
    return F.xxhash64(key).cast("double") / 2.0**64 < share - 0.5


def _lowest(cores: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest of every ``width`` neighbouring cores, the first on ties."""
    low = (cores & ~_LOW) | np.arange(len(cores), dtype=np.uint64)
    n, size = len(cores) - width + 1, 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[:n], low[width - size : width - size + n]) & _LOW


def _runs(read: Reader, length: int, core: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            offsets, names = read(*flat(batch.column(1)))
            for row, begin, end in stretches(offsets, length - 1):
                lo, hi = int(begin[0]), int(end[-1])
                if hi - lo < length:
                    continue
                cores, name = names(lo, hi)
                low = _lowest(cores, length - core + 1)
                count = np.maximum(end - begin - length + 1, 0)
                owner = np.repeat(np.arange(len(row)), count)
                at = np.arange(len(owner)) + np.repeat(begin - lo - (np.cumsum(count) - count), count)
                cut = np.flatnonzero(np.diff(low[at].astype(np.int64), prepend=-1, append=-1))
                if not len(at):
                    continue
                first, last = at[cut[:-1]], at[cut[1:] - 1]
                own = owner[cut[:-1]]
                content = pair(pair(name(first), name(last)), (last - first).astype(np.uint64))
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(ids[row[own]], pa.int64()),
                        "core": pa.array(cores[low[first]].view(np.int64)),
                        "content": pa.array(content.view(np.int64)),
                        "start": pa.array(first + lo - offsets[row[own]]),
                        "windows": pa.array((last - first + 1).astype(np.int32)),
                    }
                )

    return rows


def _windows(read: Reader, length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            offsets, names = read(*flat(batch.column(1)))
            for i, runs in enumerate(batch.column(2)):
                first, count = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in range(2))
                start = np.sort(np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum()))
                for _, begin, end in stretches(offsets[i : i + 2], length - 1):
                    lo, hi = int(begin[0]), int(end[-1])
                    here = start[(start >= lo - offsets[i]) & (start <= hi - length - offsets[i])]
                    if len(here):
                        name = names(lo, hi)[1](here + offsets[i] - lo)
                        yield pa.record_batch(
                            {"doc_id": pa.array(np.full(len(here), ids[i]), pa.int64()), "window": pa.array(name.view(np.int64)), "start": pa.array(here)}
                        )

    return rows


def repeated_spans(docs: DataFrame, read: Reader, length: int, core: int, within: bool) -> DataFrame:
    """Spans of symbols covered by a window that occurs earlier, as (doc_id, start, stop).

    ``docs`` has (doc_id, text).  Earlier means in a document with a smaller id
    or, if ``within``, also at an earlier place of the same document.  Spans may
    overlap.
    """
    docs = docs.where("doc_id is not null and text is not null")

    def later(head: Column) -> Column:
        own = F.struct("doc_id", "start")
        return own > head if within else F.col("doc_id") > head["doc_id"]

    runs = docs.mapInArrow(_runs(read, length, core), "doc_id long, core long, content long, start long, windows int")
    shared = saved(runs.groupBy("core").count().where("count > 1").select("core"))
    runs = saved(runs.join(shared, "core", "left_semi"))
    heads = runs.groupBy("core", "content").agg(F.min(F.struct("doc_id", "start")).alias("head"))
    mixed = heads.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
    marked = runs.join(heads.join(mixed, "core"), ["core", "content"])
    # Written before any text moves, so that their shuffles never lie on disk together.
    marked = saved(marked.select("doc_id", "start", "windows", later(F.col("head")).alias("copied"), "mixed").where("copied or mixed"))
    copied = marked.where("copied").select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))

    unsure = marked.where("not copied").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    windows = docs.join(unsure, "doc_id").select("doc_id", "text", "runs").mapInArrow(_windows(read, length), "doc_id long, window long, start long")
    windows = saved(windows)
    heads = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("head"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(heads, "window").where(later(F.col("head"))).select("doc_id", "start", (F.col("start") + length).alias("stop"))
    return copied.unionByName(single)


def covered(spans: pa.StructArray, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in one of the spans."""
    start, stop = (spans.field(k).to_numpy(zero_copy_only=False).clip(0, size) for k in range(2))
    steps = np.bincount(start, minlength=size + 1) - np.bincount(stop, minlength=size + 1)
    return np.cumsum(steps)[:-1] > 0


def maximal(mask: np.ndarray) -> np.ndarray:
    """Start and stop of every run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def with_spans(docs: DataFrame, spans: DataFrame, id_column: str, name: str, cut: Callable, text_column: str) -> DataFrame:
    """Add column ``name``: ``cut`` applied to each text and its spans."""
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("doc_id"))
    rows = rows.join(spans, "doc_id", "left")
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != name]
    return rows.select(*kept, cut(F.col(f"row.`{text_column}`"), "spans").alias(name))
