"""Remove byte strings that occur earlier in the corpus, by prefix doubling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import flat, mix, pair
from cairn.llm.repeats import covered, maximal, repeated_spans, with_spans

RESULT = "kept binary, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>"


def byte_reader(length: int, core: int):
    """Names byte strings by prefix doubling.

    The name of ``2 n`` bytes is the pair of the names of two ``n``-byte strings
    at offset ``n``; the last pair overlaps where ``length`` is no power of two.
    """

    def read(data: np.ndarray, offsets: np.ndarray):
        def names(lo: int, hi: int):
            part = np.ascontiguousarray(data[lo:hi])
            name, size = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).copy(), 8
            if core == 8:
                name = mix(name)
            while size < core:
                name = pair(name[:-size], name[size:])
                size *= 2

            def whole(at: np.ndarray, n: int = length) -> np.ndarray:
                if n <= core:
                    return name[at]
                half = 1 << (n - 1).bit_length() - 1
                return pair(whole(at, half), whole(at + n - half, half))

            return name, whole

        return offsets, names

    return read


def _without_bytes(text: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flat(text)
    out = []
    for i, found in enumerate(spans):
        kept = data[offsets[i] : offsets[i + 1]]
        n, removed = len(kept), []
        if found.is_valid:
            mask = covered(found.values, n)
            removed, kept = maximal(mask).tolist(), kept[~mask]
        out.append((kept.tobytes(), n, n - len(kept), [{"start": a, "stop": b} for a, b in removed]))
    names = ["kept", "n_bytes", "n_removed", "spans"]
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))]
    columns = zip(*out, strict=True) if out else [[]] * 4
    return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def remove_repeated_strings(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop each byte covered by a ``length``-byte string that also starts earlier.

    Earlier is a smaller id or an earlier place in the same text; strings never
    cross documents and are judged on the input.  Strings are named by hashes
    that double in length, and found by :func:`repeated_spans`: runs of strings
    are filed under a shorter string inside them, and those whose shorter string
    is unique leave at once.

    Adds a struct column ``dedup`` (replacing one of that name) with ``kept``
    (the remaining bytes, which may cut a character), ``n_bytes``, ``n_removed``
    and ``spans`` (maximal removed runs).  A NULL text is empty; rows without an
    id are compared with nothing and stay whole; rows that share an id count as
    one document.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    core = 1 << (length * 2 // 3).bit_length() - 1
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    spans = repeated_spans(texts, byte_reader(length, core), length, core, within=True)
    return with_spans(docs, spans, id_column, "dedup", F.arrow_udf(_without_bytes, RESULT), text_column)


def as_text(kept: Column | str) -> Column:
    """Remaining bytes as text, without characters that were cut in part."""

    def read(column: pa.Array) -> pa.Array:
        return pa.array([b if b is None else b.decode("utf-8", "ignore") for b in column.to_pylist()], pa.string())

    return F.arrow_udf(read, "string")(kept)
