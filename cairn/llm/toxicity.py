"""Score toxicity after undoing disguised spellings.

Disguises (digits and signs for letters, stretched letters, spaced-out words)
are treated as a noisy channel: a disguised word gives a lattice of possible
letters, and the Viterbi path under a character model of the corpus restores it.
The restored words are then scored by a lexicon learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import portions
from cairn.llm.repeats import sampled

#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
SUBSTITUTED, DROPPED = 1.0, 3.0
LETTERS = 28  # a to z, any other letter, and what ends a word
_SPACED = re.compile(r"(?<!\S)\w(?:[ .*_-]{1,2}\w){2,}(?!\S)")
_EDGE = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
_FRONT = _EDGE.replace("$", "").replace("@", "")


def _class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


_CLASSES = np.array([_class(chr(c).lower()[0]) if not 0xD800 <= c < 0xE000 else 0 for c in range(0x10000)], np.int32)


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each letter class follows each two, over all texts: an array of shape (28, 28, 28)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in portions(batches, 0, 1 << 20):
            text = " ".join(t for t in batch.column(0).to_pylist() if t)
            codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
            own = np.concatenate([[0, 0], _CLASSES[np.minimum(codes, 0xFFFF)], [0]])
            total += np.bincount((own[:-2] * LETTERS + own[1:-1]) * LETTERS + own[2:], minlength=LETTERS**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"key": pa.array(seen.astype(np.int32)), "n": pa.array(total[seen])})

    counts = np.zeros(LETTERS**3)
    for key, n in docs.select("text").mapInArrow(rows, "key int, n long").groupBy("key").agg(F.sum("n")).collect():
        counts[key] = n
    return counts.reshape(LETTERS, LETTERS, LETTERS)


def _features(words: set[str]) -> set[str]:
    """Words of three letters or more with their beginnings, which inflected forms share."""
    long = {w for w in words if len(w) > 3}
    return {w for w in words if len(w) == 3} | long | {w[:4] + "-" for w in long} | {w[:5] + "-" for w in long}


@dataclass
class Model:
    """Costs of letters after two others, lexicon weights, and the calibration of their sum."""

    costs: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    base: float = -3.0

    def __post_init__(self) -> None:
        self._cost = self.costs.tolist()
        self._known: dict[str, str] = {}

    def restore(self, word: str) -> str:
        """The likeliest plain spelling of a disguised word."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) > 50_000:
                self._known.clear()
            found = self._known[word] = self._decode(word)
        return found

    def _decode(self, word: str) -> str:
        paths, run = {(0, 0): (0.0, None)}, 0  # by the last two letter classes: cost, and letters as a linked list
        for i, sign in enumerate(word):
            run = run + 1 if i and sign == word[i - 1] else 1
            options = [(c, 0.0 if c == sign else SUBSTITUTED) for c in (sign if sign.isalpha() else SIGNS.get(sign, ""))]
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, letters) in paths.items():
                if not options or run > 1 and (run > 2 or not sign.isalpha()):
                    skip = cost + (DROPPED if run == 1 and sign.isalnum() else 0.0)
                    if skip < after.get((a, b), (np.inf,))[0]:
                        after[a, b] = (skip, letters)
                for letter, extra in options if run <= 2 else ():
                    c = _class(letter)
                    total = cost + extra + self._cost[a][b][c]
                    if total < after.get((b, c), (np.inf,))[0]:
                        after[b, c] = (total, (letters, letter))
                if run == 3 and letters and letters[1] == sign and letters[0] and letters[0][1] == sign:
                    shorter = cost - self._cost[a][b][_class(sign)]  # a stretched letter may also stand for one
                    key = (_class(letters[0][0][1]) if letters[0][0] else 0, b)
                    if shorter < after.get(key, (np.inf,))[0]:
                        after[key] = (shorter, letters[0])
            paths = after
        _, letters = min(paths.values(), key=lambda p: p[0])
        out = []
        while letters:
            letters, letter = letters
            out.append(letter)
        return "".join(reversed(out))

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a text, disguised ones restored."""
        text = (text or "").lower()
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        same = data[1:] == data[:-1]
        stretched = bool((same[1:] & same[:-1] & (data[2:] > 96)).any())
        out = set()
        for word in set(text.split()):
            if not word.isalpha():
                word = word.rstrip(_EDGE).lstrip(_FRONT)
                if word and not word.isalpha():
                    word = self.restore(word)
            if stretched and any(a == b == c for a, b, c in zip(word, word[1:], word[2:])):
                out.add(word)
                word = self.restore(word)
            out.add(word)
        out.update(self.restore("".join(c for c in m.group() if c.isalnum())) for m in _SPACED.finditer(text))
        out.discard("")
        return out

    def evidence(self, text: str | None) -> float:
        """Sum of the three largest weights among a text's words and word beginnings."""
        found = [self.weights[w] for w in self.weights.keys() & _features(self.words(text))]
        return sum(sorted(found)[-3:])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.base + self.slope * self.evidence(text)))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a one-variable logistic regression, lightly held towards zero."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.1, 0.1])
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def _lexicon(rows: DataFrame, most: int) -> DataFrame:
    """The words and word beginnings that mark toxic rows, with their weights.

    A weight is the log of how much oftener toxic texts have the word, at the
    low end of its error, so that a few chance finds weigh little.
    """
    total = rows.agg(F.sum("toxic").alias("all_bad"), F.sum(1 - F.col("toxic")).alias("all_good"))
    seen = rows.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
    seen = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where("bad >= 4")
    weight = F.log((F.col("bad") - 1.6 * F.sqrt("bad")) / F.col("all_bad")) - F.log((F.col("good") + 0.5) / F.col("all_good"))
    seen = seen.join(F.broadcast(total)).select("word", weight.alias("weight")).where("weight > 2")
    return seen.orderBy(F.desc("weight"), "word").limit(most)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, max_words: int = 20_000) -> Model:
    """Learn from (doc_id, text) and (doc_id, toxic).

    The character model reads every text.  The lexicon is fitted on a random
    sample of up to about ``max_labelled`` labelled documents, of which near
    copies count once, and keeps the ``max_words`` strongest words at most.
    Scores are calibrated on one half of them by a lexicon of the other half.
    """
    counts = count_letters(docs) + 0.5
    model = Model(-np.log(counts / counts.sum(axis=2, keepdims=True)))
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    taken = labels.where(sampled("doc_id", share))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            rows = [list(_features(model.words(t))) for t in batch.column(0).to_pylist()]
            keys = [str([min((xxhash.xxh32_intdigest(w, k) for w in r), default=0) for k in range(3)]) for r in rows]
            yield pa.record_batch([batch.column(1), pa.array(keys, pa.string()), pa.array(rows, pa.list_(pa.string()))], ["toxic", "copy", "words"])

    rows = docs.join(F.broadcast(taken), "doc_id").select("text", F.col("toxic").cast("int")).mapInArrow(words, "toxic int, copy string, words array<string>")
    rows = rows.groupBy("copy").agg(F.max(F.struct(F.size("words"), F.array_sort("words").alias("words")))["words"].alias("words"), F.max("toxic").alias("toxic"))
    rows = rows.persist()
    half = F.crc32("copy") % 2 == 0
    model.weights = {r["word"]: r["weight"] for r in _lexicon(rows, max_words).collect()}
    lexicon = _lexicon(rows.where(half), max_words)
    chosen = rows.where(~half).select("toxic", "copy", F.explode_outer("words").alias("word"))
    chosen = chosen.join(F.broadcast(lexicon), "word", "left").groupBy("copy", "toxic")
    top = chosen.agg(F.slice(F.sort_array(F.collect_list("weight"), asc=False), 1, 3).alias("top"))
    pairs = top.select("toxic", F.aggregate("top", F.lit(0.0), lambda a, b: a + b)).collect()
    rows.unpersist()
    y, x = np.array(pairs, float).reshape(-1, 2).T
    if 0 < y.sum() < len(y):
        model.slope, model.base = _logistic(x, y)
    return model


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row: 0 to 1, higher for likelier toxic; a NULL or empty text gets the base score."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            scores = [model.score(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(rows, f"doc_id {docs.schema[id_column].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns."""

    def clean(text: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) < threshold for t in text], pa.bool_())

    return docs.where(F.arrow_udf(clean, "boolean")(F.col(text_column)))
