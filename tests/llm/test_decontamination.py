"""Leaks of benchmark items against a direct comparison of all windows."""

from __future__ import annotations

import random

from cairn.llm.decontamination import find_leaks


def test_leaks(spark):
    r = random.Random(2)
    vocabulary = [a + b for a in "bcdfgklm" for b in ("a", "e", "io", "ö")]
    say = lambda n: [r.choice(vocabulary) for _ in range(n)]
    items = {i: say(n) for i, n in enumerate([50, 14, 23, 50, 3, 70])}
    items[4] = ["three", "special", "words"]
    docs, want = [(100, None), (101, ""), (102, " ".join(say(500)))], set()
    for i, words in items.items():
        docs.append((i, " ".join(say(40) + words + say(9))))
        want.add((i, i))
        changed = list(words)
        if len(words) >= 50:
            changed[3] = "other"  # breaks four of the five-word runs
            want.add((10 + i, i))
        else:
            changed[:: max(1, len(words) // 8)] = ["other"] * len(changed[:: max(1, len(words) // 8)])
        docs.append((10 + i, " ".join(say(5) + changed + say(300))))
        docs.append((20 + i, " ".join(words).upper().replace(" ", ", ") + "!"))
        want.add((20 + i, i))
    bench = [(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, " ?! ")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    items_frame = spark.createDataFrame(bench, "item_id long, text string")
    for at_once in (2, 2000):
        got = find_leaks(frame, items_frame, items_at_once=at_once).collect()
        assert {(g["doc_id"], g["item_id"]) for g in got} == want
    assert find_leaks(frame, items_frame.limit(0)).count() == 0
    assert find_leaks(frame.limit(0), items_frame).count() == 0


def test_near_copies_do_not_depend_on_the_number_of_items(spark):
    r = random.Random(5)
    items = [[f"{r.choice('bcdfgklm')}{r.randrange(10**6)}" for _ in range(60)] for _ in range(6)]
    docs = []
    for i, words in enumerate(items):
        changed = list(words)
        changed[30] = "other"  # 51 of 61 different five-word runs stay: a similarity of 0.836
        docs.append((i, " ".join(changed)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    for n, at_once in ((1, 2000), (6, 1), (6, 5), (6, 2000)):
        got = find_leaks(frame, bench.where(f"item_id < {n}"), items_at_once=at_once).collect()
        assert {(g["doc_id"], g["item_id"], round(g["similarity"], 3)) for g in got} == {(i, i, 0.836) for i in range(n)}
