"""Lexical search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

pytest.importorskip("cairn.llm")
from cairn.llm import lexical_search, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k):
    docs = [(i, Counter(_terms(t))) for i, t in docs]
    docs = [(i, c) for i, c in docs if c]
    n_docs, total = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(_terms(text))}
        scored = []
        for i, counts in docs:
            m = 50 + 50 * sum(counts.values()) * n_docs // total
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t, w in weights.items() if t in counts)
            if score > 0:
                scored.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scored)[:k], 1):
            yield (item, rank, i, -score)


@pytest.mark.parametrize("sample", [100, 10_000])
def test_equals_full_scoring(spark, tables_dir, sample):
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = lexical_search.search(docs, items, first_sample=sample).collect()
    want = _expected(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 50)
    assert sorted(map(tuple, found)) == sorted(want)
    if sample > 100:
        assert sorted(queries.benchmark_search(spark, tables_dir).collect()) == sorted(found)


def test_odd_rows(spark):
    """Made-up rows: ties, repeated rows and items, missing texts and ids, and signs as term borders."""
    docs = [(1, "red fox"), (2, "RED-fox"), (2, "RED-fox"), (3, None), (4, ""), (5, "ÉTÉ été red"), (None, "red fox"), (6, "été " * 5000), (7, "...")]
    items = [("a", "the red_fox, red"), ("a", "the red_fox, red"), ("b", None), (None, "été"), ("c", "unseen")]
    df = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string").repartition(4)
    found = lexical_search.search(df, spark.createDataFrame(items, "item_id string, text string"), k=3, block_bytes=100).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _expected(docs, items, 3)))
    assert lexical_search.search(df.limit(0), spark.createDataFrame(items, "item_id string, text string")).count() == 0
    assert lexical_search.search(df, spark.createDataFrame([], "item_id string, text string")).count() == 0
