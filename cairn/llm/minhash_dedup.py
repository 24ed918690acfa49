"""Group near-duplicate documents by the similarity of their word shingles.

A text's signature is one short symbol for each of many MinHashes, and two texts
differ in about as large a share of symbols as of shingles.  Signatures are cut
into chunks.  If two differ in at most ``(errors + 1) * chunks - 1`` symbols,
some chunk has no more than ``errors`` of them, so leaving out every choice of
``errors`` symbols of every chunk gives both a key in common.

Texts that share a key are compared by signature, which gives loose groups; full
shingle sets then decide inside those.  Both steps return links that connect
what belongs together, not all pairs, and compare large groups in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import BASE, flat, hash_words, mix, pair, portions, words
from cairn.llm.lexical_search import LOWER
from cairn.llm.repeats import saved
from cairn.llm.simhash_dedup import connected, merge_labels


BITMAP = 26


@dataclass(frozen=True)
class Signatures:
    """Shape of the signatures: ``chunks`` of ``width`` 16-bit symbols, with ``errors`` allowed in each.

    With the defaults, texts of similarity 0.85 differ in 9 of 60 symbols on
    average.  All pairs that differ in up to ``radius`` symbols share a key, and
    so do most of those beyond: the chance that a pair of that similarity shares
    none is about 3 in 10 million.
    """

    chunks: int = 10
    width: int = 6
    errors: int = 1

    @property
    def radius(self) -> int:
        """Differing symbols up to which all pairs are found."""
        return (self.errors + 1) * self.chunks - 1

    @property
    def reach(self) -> int:
        """Differing symbols up to which texts that share a key are compared in full."""
        return max(self.radius, self.chunks * self.width * 2 // 5)

    @cached_property
    def _factors(self) -> np.ndarray:
        return (mix(np.arange(1, self.chunks * self.width + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def sign(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One signature for each non-empty set of shingle hashes."""
        out, short = np.empty((len(starts), self.chunks * self.width), np.uint16), (hashes >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(self._factors):
            out[:, k] = mix(np.minimum.reduceat(short * factor, starts).astype(np.uint64)) & np.uint64(0xFFFF)
        return out

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """The keys of each signature: one for every chunk and choice of symbols left out."""
        parts = signatures.reshape(len(signatures), self.chunks, self.width).astype(np.uint64)
        out = []
        for n, kept in enumerate(combinations(range(self.width), self.width - self.errors)):
            name = np.arange(self.chunks, dtype=np.uint64) * BASE + np.uint64(n)
            for k in kept:
                name = pair(name, parts[:, :, k])
            out.append(name)
        return np.concatenate(out, axis=1)


def shingles(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in ascending order, and where each row's begin.

    A text with fewer than ``length`` words is one shingle; one without words has none.
    """
    data, offsets = flat(column)
    lo = offsets[0]
    data, offsets = LOWER[data[lo : offsets[-1]]], offsets - lo
    first, last, rows = words(data, offsets)
    symbols, n = hash_words(data, first, last), np.diff(rows)
    count = np.where(n == 0, 0, np.maximum(n - length + 1, 1))
    row = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + rows[row]
    names = np.zeros(len(row), np.uint64)
    for k in range(length):
        inside = at + k < rows[row + 1]
        names = np.where(inside, pair(names, symbols[np.where(inside, at + k, 0)]), names) if len(symbols) else names
    bounds = np.append(0, np.cumsum(count)).tolist()
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        names[a:b].sort()
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (names[1:] != names[:-1])
    return names[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def set_names(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set of hashes, whatever their order; zero for an empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ BASE), dtype=np.uint64)])
    size = np.diff(bounds).astype(np.uint64)
    return np.where(size > 0, pair(total[bounds[1:]] - total[bounds[:-1]], size), np.uint64(0))


def signed(docs: DataFrame, shape: Signatures, shingle: int) -> DataFrame:
    """(doc_id, text) to (doc_id, node, n_shingles, signature); ``node`` names the shingle set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1, 1 << 21):
            hashes, bounds = shingles(batch.column(1), shingle)
            size = np.diff(bounds)
            signatures = np.full(len(batch), None, object)
            full = np.flatnonzero(size)
            if len(full):
                signatures[full] = [s.tobytes() for s in shape.sign(hashes, bounds[:-1][full])]
            out = [batch.column(0), pa.array(set_names(hashes, bounds).view(np.int64)), pa.array(size), pa.array(signatures, pa.binary())]
            yield pa.record_batch(out, ["doc_id", "node", "n_shingles", "signature"])

    return docs.mapInArrow(rows, "doc_id long, node long, n_shingles long, signature binary")


def shared_keys(nodes: DataFrame, shape: Signatures) -> DataFrame:
    """(key, node) of keys that several signatures have, without keys that join just the same ones."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                data, _ = flat(batch.column(1))
                keys = shape.keys(data.view(np.uint16).reshape(len(batch), -1)) if len(data) else None
                node = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(node)], ["key", "node"])

    keys = nodes.select("node", "signature").mapInArrow(rows, "key long, node long")
    mark = F.bit_xor(F.xxhash64("node"))
    groups = keys.groupBy("key").agg(F.count("*").alias("n"), mark.alias("members")).where("n > 1")
    return keys.join(groups.groupBy("n", "members").agg(F.min("key").alias("key")).select("key"), "key")


def links_within(rows: DataFrame, group: str, compare: Callable[[pa.Table], np.ndarray], most: int, size: Column | None = None) -> DataFrame:
    """Links (a, b), a > b, that connect the nodes of each group that ``compare`` finds alike.

    ``compare`` gets a table of distinct nodes in ascending order and returns for
    each the lowest row number it is connected with.  A group whose ``size`` adds
    up to more than ``most`` is cut into parts, and every two parts are compared
    together.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.sum(F.lit(1) if size is None else size) / most).alias("_parts"))
    own, other = F.pmod(F.xxhash64("node"), F.col("_parts")), F.col("_other")
    dealt = rows.join(sizes, group).withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    dealt = dealt.withColumns({"_low": F.least("_own", other), "_high": F.greatest("_own", other)}).drop("_own", "_other", "_parts")

    def links(part: pa.Table) -> pa.Table:
        part = part.sort_by("node")
        labels = compare(part)
        node, linked = part["node"].to_numpy(), labels != np.arange(len(labels))
        return pa.table({"a": node[linked], "b": node[labels[linked]]})

    return dealt.groupBy(group, "_low", "_high").applyInArrow(links, "a long, b long")


def _alike(near: np.ndarray, labels: np.ndarray, at: int) -> None:
    left, right = np.nonzero(near)
    later = left + at > right
    merge_labels(labels, left[later] + at, right[later])


def by_signature(radius: int) -> Callable[[pa.Table], np.ndarray]:
    """Connects signatures that differ in ``radius`` symbols or fewer."""

    def compare(part: pa.Table) -> np.ndarray:
        data, _ = flat(part["signature"].combine_chunks())
        signatures = data.view(np.uint16).reshape(len(part), -1)
        labels = np.arange(len(part))
        for at in range(0, len(part), 256):
            rows, apart = signatures[at : at + 256], None
            for k in range(signatures.shape[1]):
                differ = (rows[:, k, None] != signatures[None, :, k]).view(np.uint8)
                apart = differ.astype(np.uint16) if apart is None else np.add(apart, differ, out=apart)
            _alike(apart <= radius, labels, at)
        return labels

    return compare


def by_shingles(percent: int, shingle: int) -> Callable[[pa.Table], np.ndarray]:
    """Connects texts whose shingle sets share at least ``percent`` of their union."""

    def compare(part: pa.Table) -> np.ndarray:
        hashes, bounds = shingles(part["text"].combine_chunks(), shingle)
        size, labels = np.diff(bounds), np.arange(len(part))
        row = np.repeat(np.arange(len(part)), size)
        _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
        common = count[column] > 1
        _, column = np.unique(column[common], return_inverse=True)
        row, order = row[common], np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(part), len(part)), np.float32)  # holds whole numbers up to 16 million
        for lo in range(0, column[-1] + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [lo, lo + 4096])
            has = np.zeros((len(part), 4096), np.float32)
            has[row[a:b], column[a:b] - lo] = 1
            both += has @ has.T
        for at in range(0, len(part), 256):
            shared = both[at : at + 256].astype(np.int64)
            _alike(100 * shared >= percent * (size[at : at + 256, None] + size[None, :] - shared), labels, at)
        return labels

    return compare


def near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle: int = 5,
    shape: Signatures = Signatures(),
    id_column: str = "doc_id",
    text_column: str = "text",
    most: int = 1000,
) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    Two texts are linked if their sets of ``shingle``-word sequences share at
    least ``percent`` of their union, and ``component_id`` is the smallest id
    reachable over links.  Words end at ASCII white space and A to Z are
    lower-cased.  A text with fewer words is one shingle; one without words, or
    NULL, is linked with nothing.  Rows without an id are left out; repeated ids
    keep a row each.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    rows = saved(signed(texts, shape, shingle))
    nodes = saved(rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("head"), F.any_value("signature").alias("signature")))
    close = saved(shared_keys(nodes, shape)).join(nodes.select("node", "signature"), "node")
    loose = connected(links_within(close, "key", by_signature(shape.reach), 4 * most))
    loose = loose.select(F.col("id").alias("node"), F.col("component").alias("loose"))
    loose = saved(loose.unionByName(loose.select(F.col("loose").alias("node"), "loose").distinct()))

    wanted = saved(loose.join(nodes.select("node", F.col("head").alias("doc_id")), "node"))
    named = texts.where(_maybe_in(wanted, "doc_id")).join(wanted, "doc_id").where(_set_name(shingle)(F.col("text")) == F.col("node")).dropDuplicates(["node"])
    named = saved(named.select("loose", "node", "text"))
    links = connected(links_within(named, "loose", by_shingles(percent, shingle), most, 1 + F.octet_length("text") / 4096))
    groups = nodes.join(links, nodes["node"] == links["id"], "left").select("node", "head", F.coalesce("component", "node").alias("group"))
    groups = saved(groups)
    heads = groups.groupBy("group").agg(F.min("head").alias("component_id"))
    found = rows.select("doc_id", "node", "n_shingles").join(groups.join(heads, "group").select("node", "component_id"), "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def _maybe_in(wanted: DataFrame, key: str) -> Column:
    """True for every ``key`` of ``wanted`` and few others, so that a join moves few texts.

    The test is a bitmap of ``2 ** BITMAP`` hashed keys, 8 MB however many keys there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << BITMAP))
    number = place + 1  # bitmaps count from one
    parts = wanted.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    bits = np.zeros((1 << BITMAP) // 8, np.uint8)
    for part, found in parts.collect():
        bits[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)
    sent = wanted.sparkSession.sparkContext.broadcast(bits)

    def known(at: pa.Array) -> pa.Array:
        at = at.to_numpy(zero_copy_only=False)
        return pa.array((sent.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return F.arrow_udf(known, "boolean")(place)


def _set_name(shingle: int):
    def name(text: pa.Array) -> pa.Array:
        parts = portions([pa.record_batch([text], ["text"])], 0, 1 << 21)
        return pa.array(np.concatenate([np.empty(0, np.uint64), *[set_names(*shingles(p.column(0), shingle)) for p in parts]]).view(np.int64))

    return F.arrow_udf(name, "long")
