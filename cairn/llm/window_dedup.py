"""Remove passages of words that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import flat, hash_words, rolling, words
from cairn.llm.repeats import covered, maximal, repeated_spans, with_spans

RESULT = "kept_text string, n_words long, n_removed long, spans array<struct<start: long, stop: long>>"


def word_reader(length: int, core: int):
    """Names word windows by Rabin-Karp hashes that roll over the words' own hashes."""

    def read(data: np.ndarray, offsets: np.ndarray):
        first, last, rows = words(data, offsets)
        symbols = hash_words(data, first, last)

        def names(lo: int, hi: int):
            return rolling(symbols[lo:hi], core), rolling(symbols[lo:hi], length).__getitem__

        return rows, names

    return read


def _without_words(text: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flat(text)
    whole, out = data.tobytes(), []
    for i, found in enumerate(spans):
        kept = whole[offsets[i] : offsets[i + 1]].split()
        n, removed = len(kept), []
        if found.is_valid:
            mask = covered(found.values, n)
            removed = maximal(mask).tolist()
            kept = [kept[k] for k in np.flatnonzero(~mask)]
        out.append((b" ".join(kept).decode(), n, n - len(kept), [{"start": a, "stop": b} for a, b in removed]))
    names = ["kept_text", "n_words", "n_removed", "spans"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))]
    columns = zip(*out, strict=True) if out else [[]] * 4
    return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def remove_repeated_windows(docs: DataFrame, length: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop each word covered by a ``length``-word window that also starts in a document with a smaller id.

    Windows are judged on the input texts, and repeated ones merge into maximal
    spans.  Adds a struct column ``dedup`` (replacing one of that name) with
    ``kept_text`` (kept words joined by one space), ``n_words``, ``n_removed``
    and ``spans`` (first and one-past-last word number of each removal).  A NULL
    or blank text has no words; rows without an id are compared with nothing
    and stay whole; rows that share an id count as one document.
    """
    if length < 2:
        raise ValueError("length must be 2 or more")
    core = max(1, length // 2)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    spans = repeated_spans(texts, word_reader(length, core), length, core, within=False)
    return with_spans(docs, spans, id_column, "dedup", F.arrow_udf(_without_words, RESULT), text_column)
