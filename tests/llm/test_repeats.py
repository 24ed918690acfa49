"""Repeated windows against a brute-force search on small invented texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from cairn.llm import arrays
from cairn.llm.suffix_dedup import remove_repeated_strings
from cairn.llm.window_dedup import remove_repeated_windows


def brute(rows, symbols, length, within):
    """Symbols covered by a window that starts earlier; rows: (id, text)."""
    first, out = {}, {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        own = symbols(text)
        gone = set()
        for k in range(len(own) - length + 1):
            key = tuple(own[k : k + length])
            at = first.setdefault(key, (i, k))
            if (at < (i, k)) if within else (at[0] < i):
                gone.update(range(k, k + length))
        out[i] = (own, gone)
    return out


def texts(seed):
    """Made-up texts: shared passages, near copies, loops, blanks, long runs and odd characters."""
    r = random.Random(seed)
    vocabulary = ["ab", "c", "déjà", "x1", " ", "zz", "quo", "中", "the", "of", "a\x1cb"]
    say = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    shared = [say(30), say(14), say(60)]
    rows = [(0, None), (1, ""), (2, "  \t\n"), (3, "ab " * 200), (4, "z" * 700), (5, "z" * 300), (None, shared[0])]
    for i in range(6, 60):
        body = say(r.randrange(1, 60)) + " " + r.choice(shared) + "\n" + say(r.randrange(0, 20))
        if i % 5 == 0:
            body = rows[-1][1][: r.randrange(10, 200)] + say(3) + rows[-1][1][40:]
        rows.append((i, body))
    r.shuffle(rows)
    return rows


@pytest.fixture(params=[1, 2])
def rows(request):
    return texts(request.param)


@pytest.mark.parametrize("length", [5, 13])
def test_word_windows(spark, rows, length):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, spans string").repartition(3)
    got = {r["doc_id"]: r for r in remove_repeated_windows(docs, length).collect()}
    want = brute(rows, lambda t: (t or "").encode().split(), length, within=False)
    for i, (own, gone) in want.items():
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (got[i]["dedup"]["n_words"], got[i]["dedup"]["n_removed"], got[i]["dedup"]["kept_text"]) == (len(own), len(gone), kept)
        assert got[i]["spans"] == "kept"
    assert got[None]["dedup"]["n_removed"] == 0


@pytest.mark.parametrize("length", [20, 100])
def test_byte_strings(spark, rows, length):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["dedup"] for r in remove_repeated_strings(docs, length).collect()}
    want = brute(rows, lambda t: (t or "").encode(), length, within=True)
    for i, (own, gone) in want.items():
        kept = bytes(b for k, b in enumerate(own) if k not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(own), len(gone))
        assert hashlib.sha256(got[i]["kept"]).digest() == hashlib.sha256(kept).digest()
        assert len(got[i]["spans"]) == sum(k - 1 not in gone for k in gone)


def test_long_text_in_parts():
    import numpy as np

    parts = list(arrays.stretches(np.array([0, 5, 5, 105, 108]), overlap=3, size=20))
    assert [(b.tolist(), e.tolist()) for _, b, e in parts][0] == ([0, 5], [5, 5])
    starts = [k for row, b, e in parts if row[0] == 2 for k in range(b[0], e[0] - 3)]
    assert starts == list(range(5, 102))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(docs).count() == 0
    assert remove_repeated_strings(docs).count() == 0


def test_small_shares_still_sample(spark):
    from cairn.llm.repeats import sampled

    rows = spark.range(2_000_000)
    for share in (1e-5, 0.25, 1.0):
        n = rows.where(sampled("id", share)).count()
        assert abs(n - 2_000_000 * share) <= 4 * (2_000_000 * share) ** 0.5
