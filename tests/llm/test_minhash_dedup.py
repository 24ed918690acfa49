"""MinHash near-duplicates against comparing all pairs of shingle sets."""

import random
import re

import numpy as np
import pytest

pytest.importorskip("cairn.llm")
from cairn.llm import minhash_dedup, queries
from cairn.llm.minhash_dedup import Signatures


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _expected(docs, percent):
    """(doc_id, size, smallest reachable id) by union over all pairs with a shingle in common."""
    sets, ids = [_shingles(t) for _, t in docs], [i for i, _ in docs]
    parent = list(range(len(docs)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    having = {}
    for k, own in enumerate(sets):
        for other in {j for s in own for j in having.get(s, ())}:
            both = len(own & sets[other])
            if 100 * both >= percent * (len(own) + len(sets[other]) - both):
                a, b = root(k), root(other)
                parent[max(a, b)] = min(a, b)
        for s in own:
            having.setdefault(s, []).append(k)
    lowest = {}
    for k in range(len(docs)):
        lowest[root(k)] = min(ids[k], lowest.get(root(k), ids[k]))
    return [(ids[k], len(sets[k]), lowest[root(k)]) for k in range(len(docs))]


def test_equals_all_pairs(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    want = _expected(docs.select("doc_id", "text").collect(), 85)
    found = queries.similar_text_groups(spark, tables_dir).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(want)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_group_in_parts(spark):
    """Made-up near copies around one text, in a group that is compared in several parts."""
    rng = random.Random(1)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    docs = []
    for i in range(400):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        docs.append((i, " ".join(words)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = minhash_dedup.near_duplicates(df, percent=85, most=100).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(docs, 85))


def test_odd_rows(spark):
    """Made-up rows: missing texts and ids, short and repeated texts, rows that share an id, a very long text."""
    long = " ".join(str(k) for k in range(100_000))
    docs = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (5, "something else"), (6, "two one"), (7, long), (8, long + " more"), (9, "a a a a a a a"), (10, "a a a a a")]
    df = spark.createDataFrame([*docs, (None, "one two")], "doc_id long, text string").selectExpr("*", "'x' node", "1 component_id")
    found = minhash_dedup.near_duplicates(df).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(docs, 80))
    assert minhash_dedup.near_duplicates(df.limit(0)).count() == 0


def test_keys_find_all_within_radius():
    shape, rng = Signatures(chunks=4, width=5, errors=1), np.random.default_rng(0)
    one = rng.integers(0, 1 << 16, (300, 20)).astype(np.uint16)
    other = one.copy()
    for row in other:
        row[rng.choice(20, shape.radius, replace=False)] += 1
    a, b = shape.keys(one), shape.keys(other)
    assert all(set(x) & set(y) for x, y in zip(a.tolist(), b.tolist(), strict=True))
