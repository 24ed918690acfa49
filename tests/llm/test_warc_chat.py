"""WARC round trips with damaged records, and chat repair against trying every repair."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from cairn.llm import chat, warc


def test_archives(spark, tmp_path):
    # pages made up for the test
    pages = [(i, f"http://a.example/{i}\r\nX: y", f"<p>{'é' * (i % 7)}\r\n\r\n{i % 40}</p>".encode() * 30) for i in range(200)]
    pages += [(200, None, b""), (201, "", b""), (202, "u", random.Random(1).randbytes(300_000))]
    frame = spark.createDataFrame(pages, "page_id long, url string, payload binary").repartition(4)
    warc.write_archives(warc.with_revisits(frame), f"{tmp_path}/a", warc.train(frame))
    got = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    last = {p: i for i, _, p in pages}
    assert len(got) == len(pages)
    for i, _, payload in pages:
        row = got[f"urn:page:{i}"]
        assert (row["error"], row["payload_bytes"], row["payload_digest"]) == (None, len(payload), warc.digest(payload))
        if last[payload] == i:
            assert row["record_type"] == "response" and bytes(row["payload"]) == payload
        else:
            assert row["refers_to"] == f"urn:page:{last[payload]}"
    content = bytes(spark.read.format("binaryFile").load(f"{tmp_path}/a").select("content").first()[0])
    whole = len(list(warc.records(content)))
    damaged = list(warc.records(content[:-30]))
    assert len(damaged) == whole and damaged[-1]["error"]
    warc.write_archives(warc.with_revisits(frame.limit(0)), f"{tmp_path}/b", b"")


def least(roles):
    """Least cost by trying all repairs turn by turn."""
    best = {0: 0.0}
    for role in roles:
        after = {}
        for state, cost in best.items():
            for n in range(3):
                for made in itertools.product((2, 3), repeat=n):
                    path = (state, *made)
                    if all(b in chat.NEXT[a] for a, b in zip(path, path[1:])):
                        for new in chat.NEXT[path[-1]]:
                            total = cost + n * chat.INSERTED + chat.RELABELLED * (chat.STATES[new] != role)
                            after[new] = min(total, after.get(new, 99e9))
            if state:
                total = cost + chat.MERGED + chat.RELABELLED * (chat.STATES[state] != role)
                after[state] = min(total, after.get(state, 99e9))
        best = after
    return min(best.values())


def test_chat(spark):
    r = random.Random(4)
    # conversations made up for the test, some with unknown roles
    talks = {i: [r.choice(["system", "user", "assistant", "user", "assistant", "bot", None]) for _ in range(r.randrange(1, 12))] for i in range(60)}
    talks[60] = ["user", "assistant"]
    rows = [(i, t, role, f"text {t}") for i, roles in talks.items() for t, role in enumerate(roles)]
    frame = spark.createDataFrame(rows + rows[:9], "conv_id long, turn long, role string, text string")
    whole = {r["conv_id"]: r for r in chat.format_conversations(frame).collect()}
    parts = chat.format_conversations(frame, part_turns=3).groupBy("conv_id")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "rendered"))), lambda x: x["rendered"]), "")
    cut = {r["conv_id"]: r for r in parts.agg(joined.alias("text"), F.sum("n_merged").alias("m"), F.sum("n_relabelled").alias("r"), F.sum("n_inserted").alias("i")).collect()}
    for i, roles in talks.items():
        row = whole[i]
        cost = row["n_merged"] * chat.MERGED + row["n_relabelled"] * chat.RELABELLED + row["n_inserted"] * chat.INSERTED
        assert cost == least(roles) == cut[i]["m"] * chat.MERGED + cut[i]["r"] * chat.RELABELLED + cut[i]["i"] * chat.INSERTED
        for text in (row["rendered"], cut[i]["text"]):
            named = [x.split("\n")[0] for x in text.split("<|im_start|>")[1:]]
            states = [0, *map(chat.STATES.index, named)]
            assert all(b in chat.NEXT[a] for a, b in zip(states, states[1:])) and text.endswith(chat.CLOSE)
            assert text.count("text ") == len(roles) and text.count(chat.CLOSE) == len(named)
    assert whole[60]["rendered"] == "<|im_start|>user\ntext 0<|im_end|>\n<|im_start|>assistant\ntext 1<|im_end|>\n"
    odd = spark.createDataFrame([(None, None, None, None), (1, None, "user", None)], frame.schema)
    assert chat.format_conversations(odd).count() == 2 and chat.format_conversations(frame.limit(0)).count() == 0


def test_turns_without_number_or_conversation(spark):
    # conversations made up for the test
    rows = [(1, None, "user", "yes")] * 2 + [(1, 5, "assistant", "fine")] * 2 + [(None, i % 3, "user", "hello") for i in range(40)]
    rows += [(2, None, "user", f"turn {i:03}") for i in range(95)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = chat.format_conversations(frame, part_turns=10).orderBy("conv_id", "part").collect()
    sizes, texts = {}, {}
    for r in got:
        sizes.setdefault(r["conv_id"], []).append(r["n_turns"] - r["n_inserted"] + r["n_merged"])
        texts[r["conv_id"]] = texts.get(r["conv_id"], "") + r["rendered"]
    assert sizes == {None: [10] * 4, 1: [3], 2: [10] * 9 + [5]}
    assert texts[1].count("yes") == 2 and texts[1].count("fine") == 1 and texts[None].count("hello") == 40
    places = [texts[2].index(f"turn {i:03}") for i in range(95)]
    assert places == sorted(places)
