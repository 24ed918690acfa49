"""Quality rules whose cutoffs adapt to each language and source.

Quantile sketches of every measure are kept per language and source.  Small
groups borrow the sketch of their language, or of the whole corpus, which are
merges of the same sketches, so the texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrays import flat, hash_words, mix, portions, rolling, words
from cairn.llm.repeats import saved

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
#: Measures that are judged, each a share or a mean that doesn't depend on length,
#: with the room that each has at least on both sides of the usual range.
MEASURES = {"word_length": 0.8, "symbol_share": 0.05, "dup_line_share": 0.05, "repeat_share": 0.05}
#: Measures that are zero in most texts: their middle half says nothing, so the usual range leaves out a hundredth on each side.
MOSTLY_ZERO = {"dup_line_share", "repeat_share"}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def measure(docs: DataFrame, window: int = 5) -> DataFrame:
    """Counts per row of (doc_id, lang, source, text), without the text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 3, 1 << 20):
            data, offsets = flat(batch.column(3))
            first, last, bounds = words(data, offsets)
            base = offsets[0]
            part = data[base : offsets[-1]]
            heads = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
            signs = np.concatenate([[0], np.cumsum(SYMBOLS[part])])
            chars = np.concatenate([[0], np.cumsum(heads[last - base] - heads[first - base])])
            n = np.diff(bounds)
            # windows found twice in one text, as marks on the words they cover
            hashes = rolling(hash_words(data, first, last), window)
            owner = np.repeat(np.arange(len(n)), n)
            own = np.flatnonzero(owner[: len(hashes)] == owner[window - 1 :]) if len(hashes) else np.empty(0, np.int64)
            _, which, times = np.unique(mix(hashes[own] + owner[own].astype(np.uint64)), return_inverse=True, return_counts=True)
            twice = own[times[which] > 1]
            marks = np.bincount(twice, minlength=len(first) + 1) - np.bincount(twice + window, minlength=len(first) + 1)
            repeated = np.concatenate([[0], np.cumsum(np.cumsum(marks)[: len(first)] > 0)])
            lines = [[x for x in part[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(offsets[:-1] - base, offsets[1:] - base, strict=True)]
            out = {
                "n_words": n,
                "word_chars": np.diff(chars[bounds]),
                "n_symbols": np.diff(signs[offsets - base]),
                "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
                "n_repeat_words": np.diff(repeated[bounds]),
                "n_lines": np.array([len(x) for x in lines], np.int64),
            }
            yield pa.record_batch([*batch.columns[:3], *(pa.array(out[c], pa.int64()) for c in COUNTS)], ["doc_id", "lang", "source", *COUNTS])

    ids = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "lang", "source"))
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(rows, ids + "".join(f", {c} long" for c in COUNTS))


def judge(docs: DataFrame, spread: float = 3.0, least: int = 200) -> DataFrame:
    """Counts and verdict for each row of (doc_id, lang, source, text).

    ``base_failed`` marks texts of under 10 words, or with over a fifth of their
    words in repeated five-word windows.  Among the others, a measure fails if
    it lies further outside the middle half of its language and source than
    ``spread`` times that half's width and the measure's own least room.  Repeated
    lines and words are rare, so those two fail if they lie further above 99 % of
    the texts than their least room.  Short texts vary more and get more room.  Groups of under ``least`` texts use their language's quantiles,
    and languages of under ``least`` those of all texts.  NULL languages and
    sources are groups of their own; a NULL text has no words; repeated rows
    keep a row each.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    n = F.greatest("n_words", F.lit(1))
    rows = saved(measure(docs)).withColumns(
        {
            "base_failed": failed,
            "word_length": F.col("word_chars") / n,
            "symbol_share": F.col("n_symbols") / n,
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / n,
        }
    )
    sketches = saved(rows.where(~failed).groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)))

    def merged(*keys: str) -> DataFrame:
        own = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
        fences = []
        for m, least_room in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in ((0.01, 0.99) if m in MOSTLY_ZERO else (0.25, 0.75)))
            room = F.lit(least_room) if m in MOSTLY_ZERO else F.greatest(spread * (high - low), F.lit(least_room))
            fences.append(F.struct(low.alias("low"), high.alias("high"), room.alias("room")).alias(m))
        return own.select(*keys, F.when(F.col("n") >= least, F.struct(*fences)).alias(f"by_{len(keys)}"))

    by_source, by_language = merged("lang", "source"), merged("lang")
    everything = merged().select(F.col("by_0"))
    limits = by_source.alias("s").join(by_language.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(everything))
    limits = limits.select(F.col("s.lang"), "source", F.coalesce("by_2", "by_1", "by_0").alias("limits"))
    same = F.col("r.lang").eqNullSafe(F.col("t.lang")) & F.col("r.source").eqNullSafe(F.col("t.source"))
    inside = F.lit(True)
    for m in MEASURES:
        room = F.col(f"limits.{m}.room") * (1 + 8 / F.sqrt(F.greatest("n_words", F.lit(1))))
        usual = F.col(f"r.{m}").between(F.col(f"limits.{m}.low") - room, F.col(f"limits.{m}.high") + room)
        inside &= F.col("limits").isNull() | usual
    return rows.alias("r").join(limits.alias("t"), same, "left").select("r.*", (~F.col("base_failed") & inside).alias("kept"))
