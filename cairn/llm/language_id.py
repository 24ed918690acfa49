"""Language identification by averaged subword embeddings and a linear softmax.

A text's vector is the mean of its hashed subwords' embeddings.  The softmax is
linear in that mean, so after training each subword bucket holds its share of
the language scores, and predicting is a lookup and a mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import IS_SPACE, flat, portions
from cairn.llm.repeats import sampled

BUCKETS = 1 << 16


def subwords(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of three and four bytes of the lower-cased texts, and where each row's begin.

    White space and ASCII signs count as word borders.
    """
    data, offsets = flat(pc.utf8_lower(column))
    lo, part = offsets[0], data[offsets[0] : offsets[-1]]
    plain = np.where(IS_SPACE[part] | (part < 97) | ((part > 122) & (part < 128)), 32, part).astype(np.uint32)
    padded = np.concatenate([plain, np.full(3, 32, np.uint32)])
    three = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16
    four = three | padded[3:] << 24
    out = np.empty(2 * len(part), np.int64)
    out[::2], out[1::2] = (three * np.uint32(2654435761)) >> 16, (four * np.uint32(2246822519)) >> 16
    return out, 2 * (offsets - lo)


@dataclass
class Model:
    """Language scores by bucket, and the temperature and least score of accepted predictions."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number and probability of the likeliest language of each text."""
        buckets, bounds = subwords(column)
        n = np.diff(bounds)
        total = np.zeros((len(n), len(self.languages)))
        full = n > 0
        for k in range(len(self.languages)) if full.any() else ():
            total[full, k] = np.add.reduceat(self.scores[k][buckets], bounds[:-1][full])
        return _softmax(total / np.maximum(n, 1)[:, None] / self.temperature)


def _softmax(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = np.exp(x - x.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    return p.argmax(axis=1), p.max(axis=1)


def fit(docs: DataFrame, max_texts: int = 6000, draws: int = 256, width: int = 16, epochs: int = 12, seed: int = 0) -> Model:
    """Train on (text, lang), by stochastic gradient descent on averaged embeddings.

    Uses a random sample of about ``max_texts`` rows at most, and ``draws`` random
    subwords of each whole text.  A fifth of the sample sets the temperature and
    the threshold above which 99 % of its predictions are right.
    """
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, max_texts / max(1, docs.select("lang").count()))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        for batch in portions(batches, 0, 1 << 22):
            buckets, bounds = subwords(batch.column(0))
            full = np.flatnonzero(np.diff(bounds))
            at = bounds[full][:, None] + (rng.random((len(full), draws)) * np.diff(bounds)[full][:, None]).astype(np.int64)
            packed = [row.tobytes() for row in buckets[at].astype(np.int32)]
            yield pa.record_batch([batch.column(1).take(pa.array(full)), pa.array(packed, pa.binary())], ["lang", "buckets"])

    taken = docs.where(sampled("text", share)).limit(2 * max_texts)
    rows = taken.mapInArrow(draw, "lang string, buckets binary").toPandas().sort_values(["lang", "buckets"])
    if rows.empty:
        return Model(["und"], np.zeros((1, BUCKETS)))
    languages = sorted(rows["lang"].unique())
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    x = np.array([np.frombuffer(b, np.int32) for b in rows["buckets"]])[order]
    y = np.searchsorted(languages, rows["lang"].to_numpy())[order]
    cut = len(x) - len(x) // 5
    embedding = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weights = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for at in np.array_split(rng.permutation(cut), max(1, cut // 32)):
            mean = embedding[x[at]].mean(axis=1)
            scores = mean @ weights
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(at)), y[at]] -= 1
            back = (p @ weights.T) * (rate / draws)
            weights -= rate / len(at) * mean.T @ p
            np.subtract.at(embedding, x[at].ravel(), np.repeat(back, draws, axis=0))
    model = Model(languages, (embedding @ weights).T.astype(np.float64))
    if cut < len(x):
        held, truth = model.scores[:, x[cut:]].mean(axis=2).T, y[cut:]
        options = np.geomspace(0.05, 5, 40)
        losses = [np.mean(np.log(np.exp((held - held.max(axis=1, keepdims=True)) / t).sum(axis=1)) - (held[np.arange(len(truth)), truth] - held.max(axis=1)) / t) for t in options]
        model.temperature = float(options[int(np.argmin(losses))])
        found, sure = _softmax(held / model.temperature)
        down = np.argsort(-sure)
        right = np.cumsum((found == truth)[down]) / np.arange(1, len(down) + 1)
        good = np.flatnonzero(right >= 0.99)
        model.threshold = float(sure[down][good[-1]]) if len(good) else 1.0
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each row of (doc_id, text).

    ``lang_pred`` is ``und`` with score 0 for a NULL text or one without letters.
    ``accepted`` is false for scores under the model's calibrated threshold.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in portions(batches, 1, 1 << 20):
            best, score = model.predict(batch.column(1))
            letters = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
            found, score = np.where(letters, names[best], "und"), np.where(letters, score, 0.0)
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string()), pa.array(score), pa.array(letters & (score >= model.threshold))], ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double, accepted boolean")
