"""Group near-duplicate documents by SimHash, searched with vantage-point trees.

A tree node splits fingerprints by their Hamming distance to a vantage point.
By the triangle inequality, two fingerprints within the search radius differ by
no more than the radius in that distance.  So a far fingerprint can have a near
partner only if it lies within the radius of the boundary, and just those are
copied to the near side.  The top of the tree comes from a bounded sample and
deals the fingerprints out to shards; each shard goes on splitting by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import flat, portions
from cairn.llm.repeats import saved

_ONES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stop = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate([[0], stop[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    stop = stop[shingle - 1 :] if len(words) >= shingle else stop[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(start[:n].tolist(), stop.tolist(), strict=True)], np.uint64)
    # counts eight bits at a time in the bytes of a word, which hold up to 255
    full = np.zeros((-(-n // 255), 255), np.uint64)
    full.ravel()[:n] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = ((full >> np.uint64(bit)) & _ONES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts.ravel() * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text) to (doc_id, fingerprint as a signed long)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            data, offsets = flat(batch.column(1))
            prints = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(np.array(prints, np.uint64).view(np.int64))})

    return docs.mapInArrow(rows, "doc_id long, fingerprint long")


def _split(prints: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """A vantage point, its boundary, and who goes to the near and far side; None if no split helps."""
    for vantage in rng.choice(prints, min(4, len(prints)), replace=False):
        away = np.bitwise_count(prints ^ vantage)
        bound = int(np.median(away))
        near, far = away <= bound + radius, away > bound
        if near.mean() < 0.85 and far.any():
            return int(vantage), bound, near, far
    return None


def grow(sample: np.ndarray, shards: int, radius: int) -> list[tuple[int, int] | None]:
    """The top of a tree in heap order: node k has its near child at 2k + 1 and its far child at 2k + 2."""
    rng, tree, held = np.random.default_rng(0), [], {0: sample}
    for node in range(2 * shards - 1):
        own = held.pop(node, None)
        found = _split(own, radius, rng) if own is not None and node < shards - 1 and len(own) > 16 else None
        tree.append(found and found[:2])
        if found:
            held |= {2 * node + 1: own[found[2]], 2 * node + 2: own[found[3]]}
    return tree


def deal(prints: np.ndarray, tree: list, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the shards that must hold them."""
    rows, leaves, held = [], [], {0: np.arange(len(prints))}
    for node, split in enumerate(tree):
        own = held.pop(node, None)
        if own is None or not len(own):
            continue
        if split is None:
            rows.append(own)
            leaves.append(np.full(len(own), node, np.int32))
        else:
            away = np.bitwise_count(prints[own] ^ np.uint64(split[0]))
            held |= {2 * node + 1: own[away <= split[1] + radius], 2 * node + 2: own[away > split[1]]}
    return np.concatenate(rows), np.concatenate(leaves)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked rows the lowest label of either, in place."""
    while True:
        a, b = labels[left], labels[right]
        differ = a != b
        if not differ.any():
            return
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def components(prints: np.ndarray, radius: int, block: int = 256) -> np.ndarray:
    """For each fingerprint the lowest row number it reaches by links of up to ``radius`` bits."""
    labels, rng, todo = np.arange(len(prints)), np.random.default_rng(0), [np.arange(len(prints))]
    while todo:
        own = todo.pop()
        found = _split(prints[own], radius, rng) if len(own) > block else None
        if found:
            todo += [own[found[2]], own[found[3]]]
            continue
        for at in range(0, len(own), block):  # a part that no vantage point splits is compared block by block
            part = own[at : at + block]
            i, j = np.nonzero(np.bitwise_count(prints[part][:, None] ^ prints[own[at:]][None, :]) <= radius)
            apart = i < j
            merge_labels(labels, part[i[apart]], own[at:][j[apart]])
    return labels


def near_links(prints: DataFrame, radius: int, shard_size: int = 20_000, sample_size: int = 50_000) -> DataFrame:
    """Links (a, b), a > b, that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct fingerprints with an id each.  Each shard gives a
    spanning forest, not all pairs.  Only the tree's vantage points come from a
    sample, of ``sample_size`` rows at most; every row is searched.
    """
    n = prints.count()
    shards = 1
    while n * 0.6 ** np.log2(shards) > shard_size:
        shards *= 2
    taken = [r[0] for r in prints.where(F.rand(0) < min(1.0, sample_size / max(n, 1))).select("fingerprint").limit(2 * sample_size).collect()] if shards > 1 else []
    tree = grow(np.array(taken, np.int64).view(np.uint64), shards, radius)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows, leaves = deal(batch.column(0).to_numpy().view(np.uint64), tree, radius)
                yield pa.record_batch([*batch.take(pa.array(rows)).columns, pa.array(leaves)], ["fingerprint", "id", "shard"])

    def links(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        labels = components(shard["fingerprint"].to_numpy().view(np.uint64), radius)
        linked = labels != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[labels[linked]]})

    spread = prints.select("fingerprint", "id").mapInArrow(dealt, "fingerprint long, id long, shard int")
    return spread.groupBy("shard").applyInArrow(links, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """The lowest id that each linked id reaches, as (id, component), by alternating star joins.

    Every round links each id to the lowest of its neighbours, first for those
    above it and then for those below; rounds grow with the logarithm of the
    longest chain.
    """
    edges, last = saved(links.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        last = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (doc_id, fingerprint, component_id).

    Texts are lower-cased (A to Z) and cut into words at ASCII white space;
    fingerprints up to ``radius`` bits apart are linked, and ``component_id`` is
    the smallest id reachable over links.  A text with fewer words than a
    shingle counts as one shingle; a NULL or blank text has fingerprint zero and
    links like any other.  Rows without an id are left out; repeated ids keep
    a row each.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    prints = saved(fingerprints(texts, shingle))
    heads = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected(near_links(heads, radius))
    heads = heads.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(heads, "fingerprint").select("doc_id", "fingerprint", "component_id")
