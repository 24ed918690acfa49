"""SimHash groups against brute force on invented texts and fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from cairn.llm import simhash_dedup as sd


def slow_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, radius):
    low = dict.fromkeys(prints)
    for i in sorted(prints):
        if low[i] is None:
            todo = [i]
            while todo:
                k = todo.pop()
                if low[k] is None:
                    low[k] = i
                    todo += [j for j in prints if low[j] is None and (prints[j] ^ prints[k]).bit_count() <= radius]
    return low


def test_documents(spark):
    r = random.Random(3)
    base = [" ".join(r.choice("Alpha beta GAMMA delta épée of the to".split()) for _ in range(400)) for _ in range(8)]
    rows = [(0, None), (1, " \n"), (2, "one"), (3, "ONE"), (4, "one two"), (5, "")]
    for i in range(6, 90):
        words = r.choice(base).split()
        for _ in range(r.randrange(3)):
            words[r.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    prints = {i: slow_print(t) for i, t in rows}
    low = slow_groups(prints, 2)
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in sd.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], low[i]) for i, _ in rows}
    assert sd.near_duplicates(docs.limit(0)).count() == 0


def clustered(seed, n):
    """Made-up fingerprints: random ones, each with a few close neighbours, and one tight crowd."""
    r = random.Random(seed)
    out = {r.getrandbits(64) for _ in range(n // 4)}
    for x in list(out):
        for _ in range(2):
            x ^= 1 << r.randrange(64) | 1 << r.randrange(64)
            out.add(x)
    crowd = r.getrandbits(64)
    out |= {crowd ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for _ in range(n // 4)}
    return sorted(out, key=lambda x: x * 0x9E3779B97F4A7C15 % 2**64)


def test_tree_in_shards(spark):
    prints = dict(enumerate(clustered(1, 3000)))
    low = slow_groups(prints, 2)
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in prints.items()]
    frame = spark.createDataFrame(rows, "fingerprint long, id long").repartition(3)
    groups = {r["id"]: r["component"] for r in sd.connected(sd.near_links(frame, 2, shard_size=300, sample_size=500)).collect()}
    assert {i: groups.get(i, i) for i in prints} == low


def test_long_chain(spark):
    order = list(range(200))
    random.Random(5).shuffle(order)
    links = [(max(a, b), min(a, b)) for a, b in zip(order, order[1:])]
    got = sd.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == dict.fromkeys(range(1, 200), 0)
