"""Quality counts by brute force, sensible verdicts, and held-out accuracy of language prediction."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cairn.llm import language_id, quality, queries


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_counts_and_verdicts(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    # rows made up for the test
    more = [(-1, None), (-2, ""), (-3, "é ß " * 4 + "\n\n \n x"), (-4, "a b c d e a b c d e f g h i j k l m n o p q r")]
    docs = docs.select("doc_id", "text", "lang", "source").unionByName(spark.createDataFrame([(i, t, None, None) for i, t in more], "doc_id long, text string, lang string, source string"))
    got = {r["doc_id"]: r for r in quality.judge(docs, least=20).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        want = slow_counts(text)
        assert [got[i][c] for c in quality.COUNTS[:5]] == want, i
        assert got[i]["base_failed"] == (want[0] < 10 or want[4] * 100 > want[0] * 20)
        assert not (got[i]["kept"] and got[i]["base_failed"])
    assert quality.judge(docs.limit(0)).count() == 0


def test_verdicts_follow_quality(spark, tables_dir):
    folder = tables_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = {r[0]: r[1] for r in queries.quality_verdicts(spark, folder).where("n_words >= 10").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.3, kept


def test_repetition_is_judged_by_its_group(spark):
    r = random.Random(1)
    say = lambda n: [f"w{r.randrange(10**5):05}" for _ in range(n)]
    # texts made up for the test; the last two repeat more than the others, but pass the fixed rules
    texts = ["\n".join(" ".join(say(4)) for _ in range(50)) for _ in range(300)]
    same, passage = " ".join(say(4)), say(15)
    texts.append("\n".join(same if i % 5 == 0 else " ".join(say(4)) for i in range(50)))
    texts.append(" ".join(say(70) + passage + say(70) + passage + say(30)))
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = quality.judge(docs)
    assert got.where("base_failed").count() == 0
    assert {x["doc_id"] for x in got.where("not kept").collect()} == {300, 301}


def test_languages(spark, tables_dir):
    folder = tables_dir.replace("sf0.01", "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = queries.language_predictions(spark, folder).join(docs, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_languages(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "é", "fr")], "doc_id long, text string, lang string")
    for model in (language_id.fit(docs), language_id.fit(docs.limit(0))):
        got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, model).collect()}
        assert got[1] == got[2] == got[3] == "und" and got[4] in model.languages
