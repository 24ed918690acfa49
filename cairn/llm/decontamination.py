"""Find documents that contain benchmark items.

Windows of each item's length slide over the documents and are compared by
SimHash.  Items are filed under four 16-bit blocks of their fingerprint: two
fingerprints up to 15 bits apart differ by 3 bits at most in one of the blocks,
so looking up those close blocks finds every item within that radius.  The
candidates are then verified by exact similarity of their weighted shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import flat, hash_words, portions, rolling, words

RADIUS, BLOCKS, BITS = 15, 4, 16
#: Letters and digits stay, other ASCII characters part words.
_KEEP = np.array([b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)], np.uint8)
_CLOSE = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BITS), n)], np.uint64)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of a text column, and where each row's begin."""
    data, offsets = flat(pc.utf8_lower(column))
    data = _KEEP[data]
    first, last, rows = words(data, offsets)
    return hash_words(data, first, last), rows


def window_prints(hashes: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` words: a bit is set if over half of the words have it."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    total = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits((total[length:] - total[:-length]) * 2 > length, axis=1).view(np.uint64).ravel()


def shingle_weights(items: DataFrame, shingle: int) -> tuple[dict[int, float], float]:
    """Weights of the shingles that several of all items have, and the weight of any other.

    A shingle outside the benchmark weighs as much as one found in a single
    item, so a changed word costs the same however many items there are.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0, 1 << 21):
            hashes, bounds = word_hashes(batch.column(0))
            own = [np.unique(rolling(hashes[a:b], min(shingle, b - a))) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b > a]
            if own:
                # a row without a shingle counts the item itself
                yield pa.record_batch({"shingle": pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(np.concatenate(own).view(np.int64))])})

    spread = {r[0]: r[1] for r in items.select("text").mapInArrow(rows, "shingle long").groupBy("shingle").count().where("count > 1 or shingle is null").collect()}
    n = spread.pop(None, 0)
    return {s % (1 << 64): 1 + log((1 + n) / (1 + k)) for s, k in spread.items()}, 1 + log((1 + n) / 2)


class Index:
    """A block of benchmark items, ready for lookups."""

    def __init__(self, ids: list[int], texts: list[str], shingle: int, weights: Broadcast[tuple[dict[int, float], float]]) -> None:
        hashes, rows = word_hashes(pa.array(texts, pa.string()))
        used = [(i, hashes[a:b]) for i, a, b in zip(ids, rows[:-1], rows[1:], strict=True) if b > a]
        self.ids = np.array([i for i, _ in used], np.int64)
        self.lengths = np.array([len(h) for _, h in used], np.int64)
        self.sizes = np.minimum(self.lengths, shingle)
        self.shingles = [Counter(rolling(h, k).tolist()) for (_, h), k in zip(used, self.sizes, strict=True)]
        self.weights = weights
        self.prints = np.array([window_prints(h, len(h))[0] for _, h in used], np.uint64)
        self.reach: dict[int, set[int]] = {}  # lengths of the items with a shingle
        for own, n in zip(self.shingles, self.lengths.tolist(), strict=True):
            for s in own:
                self.reach.setdefault(s, set()).add(n)
        self.parts = {k: self._having(k) for k in np.unique(self.sizes).tolist()}
        near = [((self.prints >> np.uint64(b * BITS)) & np.uint64(0xFFFF))[:, None] ^ _CLOSE | np.uint64(b << BITS) for b in range(BLOCKS)]
        keys = np.concatenate([n.ravel() for n in near]) if len(used) else np.empty(0, np.uint64)
        owner = np.tile(np.repeat(np.arange(len(used), dtype=np.int32), len(_CLOSE)), BLOCKS)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order].astype(np.uint32), owner[order]

    def _having(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The items' shingles of ``size`` words, and a quick test for them."""
        known = np.array(sorted({s for own, k in zip(self.shingles, self.sizes, strict=True) if k == size for s in own}), np.uint64)
        quick = np.zeros(1 << 20, bool)
        quick[known & np.uint64(0xFFFFF)] = True
        return known, quick

    def near(self, prints: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of window and ``length``-word item with fingerprints within the radius."""
        found = []
        for b in range(BLOCKS):
            keys = ((prints >> np.uint64(b * BITS)) & np.uint64(0xFFFF) | np.uint64(b << BITS)).astype(np.uint32)
            lo, n = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            n = n - lo
            at = np.repeat(np.arange(len(prints)), n)
            item = self.owner[np.arange(len(at)) + np.repeat(lo - (np.cumsum(n) - n), n)]
            close = (self.lengths[item] == length) & (np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS)
            found.append(at[close] * len(self.ids) + item[close])
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.ids)))

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of the shingles of a window and an item; rarer shingles weigh more."""
        own, other = Counter(rolling(window, int(self.sizes[item])).tolist()), self.shingles[item]
        weights, rare = self.weights.value
        both = sum(weights.get(s, rare) * min(n, other[s]) for s, n in own.items() if s in other)
        total = sum(weights.get(s, rare) * n for s, n in (*own.items(), *other.items()))
        return both / (total - both)

    def leaks(self, hashes: np.ndarray, hits: np.ndarray, shared: np.ndarray, least: float) -> dict[int, tuple[int, float]]:
        """Items found in one document: start and similarity of the best window.

        ``hits`` are the places of the ``shared`` shingles; a window without one
        has similarity zero.
        """
        best: dict[int, tuple[int, float]] = {}
        lengths: dict[int, list[int]] = {}
        for at, shingle in zip(hits.tolist(), shared.tolist(), strict=True):
            for n in self.reach[shingle]:
                lengths.setdefault(n, []).append(at)
        for length, places in lengths.items():
            if length > len(hashes):
                continue
            ends = np.array(places)
            starts = np.bincount(np.maximum(ends - length + 1, 0), minlength=len(hashes) + 1) - np.bincount(ends + 1, minlength=len(hashes) + 1)
            starts = np.flatnonzero(np.cumsum(starts[: len(hashes) - length + 1]) > 0)
            for part in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                for at in range(0, len(part), 1 << 14):
                    lo, hi = int(part[at]), int(part[min(at + (1 << 14), len(part)) - 1])
                    where, items = self.near(window_prints(hashes[lo : hi + length], length), length)
                    for s, item in zip((where + lo).tolist(), items.tolist(), strict=True):
                        alike = self.similarity(hashes[s : s + length], item)
                        if alike >= least and alike > best.get(item, (0, 0.0))[1]:
                            best[item] = (s, alike)
        return best


def _scan(index: Index, least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1, 1 << 21):
            hashes, bounds = word_hashes(batch.column(1))
            places, shared = [], []
            for size, (known, quick) in index.parts.items():
                own = rolling(hashes, size)
                at = np.flatnonzero(quick[own & np.uint64(0xFFFFF)])
                k = np.minimum(np.searchsorted(known, own[at]), len(known) - 1)
                same = known[k] == own[at]
                at, k = at[same], k[same]
                inside = np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + size - 1, "right")
                places.append(at[inside])
                shared.append(known[k[inside]])
            if not places or not sum(map(len, places)):
                continue
            places, shared = np.concatenate(places), np.concatenate(shared)
            owner = np.searchsorted(bounds, places, "right") - 1
            out = []
            for row in np.unique(owner).tolist():
                own = owner == row
                a, b = bounds[row], bounds[row + 1]
                doc = batch.column(0)[row].as_py()
                out += [(doc, int(index.ids[i]), int(s), int(index.lengths[i]), v) for i, (s, v) in index.leaks(hashes[a:b], places[own] - a, shared[own], least).items()]
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], ["doc_id", "item_id", "start", "n_words", "similarity"])

    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, shingle: int = 5, items_at_once: int = 2000) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``docs`` has (doc_id, text) and ``benchmark`` (item_id, text).  Returns
    doc_id, item_id, and of the best window its first word ``start``,
    ``n_words`` and ``similarity``.  Case and punctuation don't count.  Rows
    without an id, text or words match nothing; repeated rows give repeated
    results.  No data is shuffled: the items go to the documents, in blocks of
    ``items_at_once`` however many there are.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    result, block = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, n_words long, similarity double"), []
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(items, shingle))

    def scan(result: DataFrame, block: list) -> DataFrame:
        index = Index([r[0] for r in block], [r[1] for r in block], shingle, weights)
        return result.unionByName(docs.mapInArrow(_scan(index, similarity), result.schema))

    for item in items.toLocalIterator():
        block.append(item)
        if len(block) == items_at_once:
            result, block = scan(result, block), []
    return scan(result, block) if block else result
