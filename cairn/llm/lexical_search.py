"""Ranked lexical search: the best documents for each of many texts, exactly.

A document is a sparse vector of *impacts*, one for each of its terms, which
grow with the term's frequency and shrink with the document's length; a query
is a vector of term weights, and a score is their product.

The search follows LEMP.  Documents are ordered by the length of their impact
vectors and cut into buckets.  By the Cauchy-Schwarz inequality a bucket holds
no hit for a query if the product of both lengths is below the score that its
k-th best document already has.  Inside a bucket, the same threshold bounds what
a hit's share of the query's heaviest terms must be.  Documents that pass are
scored in integers.

Thresholds start from nested samples: a small one is searched whole, and what it
finds prunes the next, so the number of hits that leave the last pass doesn't
grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.arrays import flat, hash_words, portions, words
from cairn.llm.repeats import saved

#: Bytes that end a term: all of ASCII but letters and digits.
ENDS_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BUCKET = 1024
GROWTH = 64  # times that each sample is larger than the one before
FOCUS = 3  # terms of a query whose bounds are checked first
SLACK = 1e-9  # for rounding in bounds, which must never drop a hit


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text column, and where each row's begin."""
    data, offsets = flat(column)
    lo = offsets[0]
    data, offsets = LOWER[data[lo : offsets[-1]]], offsets - lo
    first, last, rows = words(data, offsets, ENDS_TERM)
    return hash_words(data, first, last), rows


@dataclass
class Queries:
    """A block of queries: for each its distinct terms, numbered within the block's vocabulary."""

    rows: list[tuple]
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def read(cls, rows: list[tuple]) -> Queries:
        hashes, bounds = terms(pa.array([text for *_, text in rows], pa.string()))
        vocabulary = np.unique(hashes)
        return cls(rows, vocabulary, [np.searchsorted(vocabulary, np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])


def blocks(rows: Iterable[tuple], most_bytes: int) -> Iterator[list[tuple]]:
    """Cut (query number, id, text) into blocks of about ``most_bytes`` of text."""
    block, size = [], 0
    for number, (key, text) in enumerate(rows):
        block.append((number, key, text))
        size += len(text or "") + 64
        if size >= most_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def matches(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts): how often each document with a term has those of ``vocabulary``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            hashes, bounds = terms(batch.column(1))
            at = np.searchsorted(vocabulary, hashes).clip(0, max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.empty(0, np.int64)
            row = np.searchsorted(bounds, known, "right") - 1
            pairs, counts = np.unique(row << 32 | at[known], return_counts=True)
            full = np.flatnonzero(np.diff(bounds))
            cuts = np.append(np.searchsorted(pairs >> 32, full), len(pairs)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x.astype(np.int32))) for x in (pairs & 0xFFFFFFFF, counts)]
            yield pa.record_batch([batch.column(0).take(pa.array(full)), pa.array(np.diff(bounds)[full]), *lists], ["doc_id", "n_terms", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>")


def document_counts(found: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    counts = np.zeros(size, np.int64)
    for term, n in found.select("terms").mapInArrow(rows, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


@dataclass
class Search:
    """Query weights and corpus totals, enough to score any part of the corpus."""

    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    total_terms: int
    k: int

    def impacts(self, n_terms: np.ndarray, row: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of each (row, term) entry, in integers."""
        share = 50 * n_terms
        if len(share) and int(share.max()) * self.documents >= 1 << 63:
            length = np.array([int(x) * self.documents // self.total_terms for x in share], np.int64)
        else:
            length = share * self.documents // self.total_terms
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 20 * (50 + length[row]))

    def hits(self, batches: Iterator[pa.RecordBatch], least: np.ndarray) -> Iterator[pa.RecordBatch]:
        """(query, doc_id, score) of all rows that may be among a query's ``k`` best."""
        least = least.copy()  # the score to reach, by query
        best = [np.empty(0, np.int64) for _ in self.terms]
        lengths = [math.sqrt(float((self.weights[t].astype(float) ** 2).sum())) for t in self.terms]
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), sizes)
            term = lists.flatten().to_numpy()
            impact = self.impacts(batch.column(1).to_numpy(), row, batch.column(3).flatten().to_numpy())
            norm = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(batch)))
            order = np.argsort(-norm, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            down = np.lexsort((place[row], term, place[row] // BUCKET))  # by bucket, then term
            row, term, impact = place[row][down], term[down], impact[down]
            edges = np.searchsorted(row // BUCKET, np.arange(-(-len(batch) // BUCKET) + 1))
            found = []
            live = [q for q in range(len(self.terms)) if lengths[q] > 0]
            for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                own = norm[order[b * BUCKET : (b + 1) * BUCKET]]
                live = [q for q in live if lengths[q] * own[0] * (1 + SLACK) >= least[q]]
                if not live or lo == hi:
                    break
                bucket = Bucket(own, row[lo:hi] - b * BUCKET, term[lo:hi], impact[lo:hi])
                for q in live:
                    at, score = bucket.above(self.terms[q], self.weights[self.terms[q]], lengths[q], least[q])
                    if len(at):
                        found.append((np.full(len(at), q), order[at + b * BUCKET], score))
                        best[q] = np.sort(np.concatenate([best[q], score]))[-self.k :]
                        if len(best[q]) == self.k:
                            least[q] = max(least[q], best[q][0])
            if found:
                query, at, score = (np.concatenate(x) for x in zip(*found, strict=True))
                keep = score >= least[query]
                yield pa.record_batch([pa.array(query[keep]), batch.column(0).take(pa.array(at[keep])), pa.array(score[keep])], ["query", "doc_id", "score"])


@dataclass
class Bucket:
    """Documents of similar vector length: entries ordered by term, then document."""

    norm: np.ndarray
    row: np.ndarray
    term: np.ndarray
    impact: np.ndarray

    def above(self, terms: np.ndarray, weights: np.ndarray, length: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores."""
        lo, hi = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
        passed = None
        near = least / (length * self.norm[0]) if self.norm[0] else 0.0  # cosine that the longest document needs
        if near > 0:
            for f in np.argsort(-weights, kind="stable")[:FOCUS]:
                share = weights[f] / length
                floor = share * near - math.sqrt(max(0.0, 1 - share**2) * max(0.0, 1 - near**2)) - SLACK
                if floor > 0:
                    own = self.row[lo[f] : hi[f]]
                    own = own[self.impact[lo[f] : hi[f]] >= floor * self.norm[own]]
                    passed = own if passed is None else np.intersect1d(passed, own, assume_unique=True)
        scores = np.zeros(len(self.norm), np.int64)
        for a, b, w in zip(lo.tolist(), hi.tolist(), weights.tolist(), strict=True):
            if a < b:
                scores[self.row[a:b]] += w * self.impact[a:b]
        at = np.flatnonzero(scores >= max(least, 1)) if passed is None else np.sort(passed[scores[passed] >= max(least, 1)])
        return at, scores[at]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50, first_sample: int = 10_000, block_bytes: int = 16 << 20) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns (item_id, rank, doc_id, score): ranks from 1, highest score first and
    equal ones by ascending id; only scores above 0.  Terms are runs of letters,
    digits and characters outside ASCII, with A to Z lower-cased, and count once
    in an item.  A NULL text has no terms.  Documents without an id come last
    among equals; rows that share an id are ranked each on their own, and so are
    repeated items.

    Items are searched in blocks of about ``block_bytes`` of text, each of which
    reads the documents once.
    """
    texts = docs.select("doc_id", "text")
    kinds = [f"{name} {df.schema[name].dataType.simpleString()}" for name, df in (("item_id", items), ("doc_id", docs))]
    out = None
    for block in blocks(items.select("item_id", "text").toLocalIterator(), block_bytes):
        queries = Queries.read(block)
        found = saved(matches(texts, queries.vocabulary))
        documents, total = found.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        counts = document_counts(found, len(queries.vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in counts], np.int64)
        plan = Search(queries.terms, weights, documents, total, k)
        numbers = found.sparkSession.createDataFrame([(q, key) for q, (_, key, _) in enumerate(block)], f"query long, {kinds[0]}")
        best = saved(_pruned(plan, found, kinds[1], first_sample))
        ranked = best.join(F.broadcast(numbers), "query").select("item_id", F.col("rank"), "doc_id", "score")
        out = ranked if out is None else out.unionByName(ranked)
    return out if out is not None else docs.sparkSession.createDataFrame([], f"{kinds[0]}, rank int, {kinds[1]}, score long")


def _pruned(plan: Search, found: DataFrame, kind: str, first_sample: int) -> DataFrame:
    """Ranked hits of every query, over samples that grow to the whole corpus."""
    parts = 1
    while plan.documents > first_sample * parts * GROWTH**0.5:
        parts *= GROWTH
    least = np.ones(len(plan.terms), np.int64)
    while True:
        part = found if parts == 1 else found.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
        hits = part.mapInArrow(lambda batches, least=least: plan.hits(batches, least), f"query long, {kind}, score long")
        ranked = _ranked(hits, plan.k)
        if parts == 1:
            return ranked
        for query, score in ranked.where(F.col("rank") == plan.k).select("query", "score").collect():
            least[query] = max(least[query], score)
        parts //= GROWTH
