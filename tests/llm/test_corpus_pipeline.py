"""The pipeline end to end on the small tables, with odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages(spark, request, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, folder))
        assert name == "token ids" or docs.columns == columns
        n = docs.count()
        assert 0.5 * before < n <= before and n == docs.select("doc_id").distinct().count()
    assert docs.where("not round_trip").count() == 0
    assert docs.agg(F.sum("n_pieces")).first()[0] > 0


def test_rows_with_missing_or_shared_ids(spark, tmp_path):
    r = random.Random(3)
    a, b, c, d, item = (" ".join(f"{r.choice('bcdfgklm')}{r.randrange(10**6)}" for _ in range(80)) for _ in range(5))
    # texts made up for the test: copies and leaks among rows without an id or with the same one
    rows = [(None, a), (None, a), (7, b), (7, b), (7, c), (3, c), (None, d), (9, d), (8, item), (8, a + " x"), (None, item + " y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where(~F.col("text").contains(item) & ~F.col("text").endswith(" x")), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (7, b), (3, c), (9, d)], key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([x for x in rows if item not in x[1]], key=str)


def test_shared_ids_keep_their_own_text(spark, tmp_path):
    r = random.Random(4)
    once, twice = (" ".join(f"{r.choice('bcdfgklm')}{r.randrange(10**6)}" for _ in range(60)) for _ in range(2))
    rows = [(1, twice), (2, once), (2, twice), (None, once[::-1])]  # made-up texts; two rows share an id
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").coalesce(1)
    kept = corpus_pipeline.cut_repeated_strings(spark, docs, str(tmp_path)).collect()
    assert {r["text"] for r in kept} == {twice, once, "", once[::-1]}
