"""Merkle trees: folding equals rebuilding, and odd rows get a defined place."""

import hashlib

import pytest

pytest.importorskip("cairn.llm")
from pyspark.sql import functions as F

from cairn.llm import merkle


def _rebuilt(nodes):
    while len(nodes) > 1:
        nodes = [hashlib.sha256(b"".join(nodes[k : k + 16])).hexdigest().encode() for k in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 2, 16, 17, 33, 256])
def test_fold_equals_rebuilding(n):
    nodes = [hashlib.sha256(b"%d" % k).hexdigest().encode() for k in range(n)]
    top, paths = merkle.climb(nodes, merkle._levels(n))
    assert top == _rebuilt(nodes)
    other = hashlib.sha256(b"another row").hexdigest().encode()
    for k in {0, n // 2, n - 1}:
        node = other
        for slot in paths[k]:
            node = slot.fold(node)
        assert node == _rebuilt([*nodes[:k], other, *nodes[k + 1 :]])


def test_odd_rows(spark):
    """NULL groups and ids, rows that share an id, equal rows, and columns named like those of the result."""
    rows = [(None, None, "a", 1), (1, "x", "b", 2), (1, "x", "c", 3), (1, "x", "c", 3), (2, None, None, 4), (3, "", "d", 5)]
    df = spark.createDataFrame(rows, "key int, kind string, text string, root int")
    df = df.withColumn("tree", merkle.record_digest([F.col("key"), F.col("text")]))
    df = df.withColumn("leaf", F.when(F.col("text") == "b", F.sha2(F.lit("changed"), 256)).otherwise(F.col("tree")))
    found = merkle.audit(df, "kind", "key", "tree", "leaf").collect()
    assert len(found) == 6
    assert [r["key"] for r in found if not r["verified"]] == [1]
    assert len({r["root"] for r in found}) == 1
    assert len({r["subroot"] for r in found}) == 3
    again = merkle.audit(df.repartition(5), "kind", "key", "tree", "leaf").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_digest_tells_values_apart(spark):
    row = spark.range(1).select(
        merkle.record_digest([F.lit("ab"), F.lit("c")]).alias("a"),
        merkle.record_digest([F.lit("a"), F.lit("bc")]).alias("b"),
        merkle.record_digest([F.lit("é"), F.lit(None)]).alias("c"),
    ).first()
    assert row["a"] != row["b"]
    assert row["c"] == hashlib.sha256("2:é-".encode()).hexdigest()
