"""Merkle tree over a dataset, with proofs that need no other row.

The rows of each group are the leaves of one tree, in the order of their ids;
the groups' roots are the leaves of a last tree, whose root stands for the
dataset.  A node is the SHA-256 of its children's hexadecimal digests.

A parent keeps a copy of its hash state before each child slot.  To see what
the root would be with another child, the state of that slot goes on with the
replacement and the siblings right of it; those on its left are not hashed
again.

Spark builds the tree in blocks of ``WIDTH ** LEVELS`` neighbouring nodes, each
one small task group: upwards for the roots, then downwards to hand each block
the siblings of the nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.repeats import saved

WIDTH = 16  # children of a node
LEVELS = 2  # levels that one task group builds
BLOCK = WIDTH**LEVELS


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and its text; a NULL is ``-``."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


@dataclass
class Slot:
    """A child's place in its parent: the hash state before it, and its siblings on either side."""

    state: hashlib._Hash
    left: bytes
    right: bytes

    def fold(self, child: bytes) -> bytes:
        """The parent's digest with ``child`` in this place."""
        state = self.state.copy()
        state.update(child + self.right)
        return state.hexdigest().encode()


def parent(children: list[bytes]) -> tuple[bytes, list[Slot]]:
    """The digest over ``children`` and the slot of each."""
    whole, state, slots, at = b"".join(children), hashlib.sha256(), [], 0
    for child in children:
        slots.append(Slot(state.copy(), whole[:at], whole[at + len(child) :]))
        state.update(child)
        at += len(child)
    return state.hexdigest().encode(), slots


def climb(nodes: list[bytes], levels: int) -> tuple[bytes, list[list[Slot]]]:
    """The node ``levels`` above a block of neighbours, and each one's slots on the way up."""
    paths: list[list[Slot]] = [[] for _ in nodes]
    for level in range(levels):
        raised = []
        for at in range(0, len(nodes), WIDTH):
            digest, slots = parent(nodes[at : at + WIDTH])
            raised.append(digest)
            for k, slot in enumerate(slots, at):
                for path in paths[k * WIDTH**level : (k + 1) * WIDTH**level]:
                    path.append(slot)
        nodes = raised
    return nodes[0], paths


def _levels(nodes: int) -> int:
    """Levels that a block of a tree with so many nodes still has to rise."""
    levels = 0
    while nodes > 1 and levels < LEVELS:
        nodes, levels = -(-nodes // WIDTH), levels + 1
    return levels


def _sorted(block: pa.Table) -> tuple[pa.Table, int]:
    return block.sort_by("pos"), _levels(block["size"][0].as_py())


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, each row's place within its ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are sorted in ranges, and only the counts per tree and range are summed
    up, so a tree of any size is spread over many tasks.
    """
    keys = ["tree", *order]
    at = F.monotonically_increasing_id()  # range number, then place within the range
    rows = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", at))
    part = F.shiftright("_at", 33).alias("_part")
    counts = rows.groupBy("tree", part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")
    counts = counts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    placed = rows.withColumn("_part", part).join(counts, ["tree", "_part"])
    return placed.withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _block() -> Column:
    return F.floor(F.col("pos") / BLOCK).alias("block")


def layers(leaves: DataFrame) -> list[DataFrame]:
    """(tree, pos, size, digest) of the leaves, then of their blocks' tops, until each tree has one node."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        block, levels = _sorted(block)
        digest, _ = climb([d.encode() for d in block["digest"].to_pylist()], levels)
        size = -(-block["size"][0].as_py() // BLOCK)
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "size": [size], "digest": [digest.decode()]}, schema)

    schema = pa.schema({"tree": pa.string(), "pos": pa.int64(), "size": pa.int64(), "digest": pa.string()})
    found = [leaves.select("tree", "pos", "size", "digest")]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        found.append(saved(found[-1].groupBy("tree", _block()).applyInArrow(top, "tree string, pos long, size long, digest string")))
        most = -(-most // BLOCK)
    return found


_ABOVE = "tree string, pos long, left array<string>, right array<string>, subroot string"


def _above(rows: pa.Table) -> tuple[list[Slot], str]:
    """The slots over a block, lowest first, and its tree's root."""
    row = rows.select(["left", "right", "subroot"]).to_pylist()[0]
    slots = []
    for left, right in zip(row["left"], row["right"], strict=True):
        slots.append(Slot(hashlib.sha256(left.encode()), left.encode(), right.encode()))
    return slots, row["subroot"]


def descend(found: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Siblings on the way up from every node of the lowest of the layers ``found``.

    ``tops`` has the same columns for each tree as a whole.
    """

    def siblings(key: tuple, block: pa.Table, over: pa.Table) -> pa.Table:
        block, levels = _sorted(block)
        _, paths = climb([d.encode() for d in block["digest"].to_pylist()], levels)
        slots, subroot = _above(over)
        sides = [[[getattr(s, side).decode() for s in [*p, *slots]] for p in paths] for side in ("left", "right")]
        texts = [pa.array(side, pa.list_(pa.string())) for side in sides]
        return pa.table([block["tree"], block["pos"], *texts, pa.array([subroot] * len(paths))], ["tree", "pos", "left", "right", "subroot"])

    for layer in reversed(found):
        tops = saved(layer.groupBy("tree", _block()).cogroup(tops.groupBy("tree", "pos")).applyInArrow(siblings, _ABOVE))
    return tops


def audit(rows: DataFrame, group: str, order: str, digest: str, received: str) -> DataFrame:
    """Check each row's received copy against the dataset's Merkle root.

    ``digest`` and ``received`` name columns with the :func:`record_digest` of the
    original row and of its copy.  Returns one row for each, with the columns
    ``order`` (its id), ``leaf``, ``subroot`` (root of its group), ``root``,
    ``proof_sha256`` (SHA-256 of all siblings up to the root), ``folded_root``
    (the root that the copy leads to) and ``verified``.

    Rows of a group are ordered by id, those without one first; rows that share
    an id by digest.  A NULL group is a group of its own and comes first.  An
    empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("id"), F.col(digest).alias("digest"), F.col(received).alias("received"))
    leaves = saved(numbered(saved(leaves), ["id", "digest", "received"]))
    found = layers(leaves)

    groups = found[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = saved(numbered(groups, ["group"]))
    over = layers(groups)
    top = over[-1].first()
    root = top["digest"] if top else ""
    none = F.array().cast("array<string>")
    tops = over[-1].select("tree", "pos", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"))
    paths = descend(over, tops).select("pos", "left", "right")
    tops = groups.join(paths, "pos").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), "left", "right", F.col("digest").alias("subroot"))
    above = descend(found[1:], tops)

    def judged(key: tuple, block: pa.Table, over: pa.Table) -> pa.Table:
        block, levels = _sorted(block)
        _, paths = climb([d.encode() for d in block["digest"].to_pylist()], levels)
        slots, subroot = _above(over)
        common = b"".join(s.left + s.right for s in slots)
        proofs, roots = [], []
        for path, node in zip(paths, block["received"].to_pylist(), strict=True):
            proofs.append(hashlib.sha256(b"".join([s.left + s.right for s in path] + [common])).hexdigest())
            node = node.encode()
            for slot in [*path, *slots]:
                node = slot.fold(node)
            roots.append(node.decode())
        n = len(proofs)
        same = [r == root for r in roots]
        out = [block["id"], block["digest"], *map(pa.array, ([subroot] * n, [root] * n, proofs, roots, same))]
        return pa.table(out, [order, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    schema = f"`{order}` {rows.schema[order].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", "pos")).applyInArrow(judged, schema)
