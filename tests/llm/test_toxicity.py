"""Restoring disguised words, and held-out accuracy on the labelled documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import queries, toxicity


@pytest.fixture(scope="module")
def model(spark):
    text = "the stupid idiot said that all clowns fall in the ball pool and a moron is too good " * 50
    counts = toxicity.count_letters(spark.createDataFrame([(text,), (None,), ("",)], "text string")) + 0.5
    return toxicity.Model(-np.log(counts / counts.sum(axis=2, keepdims=True)))


def test_disguises(model):
    # spellings made up for the test
    for disguised, plain in {"1d10t": "idiot", "$tup1d": "stupid", "i.d.i.o.t": "idiot", "idiooooot": "idiot", "m0r0n!!": "moron"}.items():
        assert plain in model.words(f"you {disguised}, go"), disguised
    assert "idiot" in model.words("an i d i o t here")
    assert {"ball", "good"} <= model.words("Ball, good.")
    assert model.words(None) == model.words(" \n") == set()


def test_held_out(spark, tables_dir):
    """Toxic documents of labelled quality 0 are generated junk, and most of them
    hold no word that marks toxicity, so they have a bound of their own."""
    folder = tables_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out")
    found = lambda part: part.where("toxic = 1").agg(F.avg("predicted")).first()[0]
    assert found(rows.where("quality = 1")) > 0.95
    assert found(rows) > 0.9
    assert rows.where("toxic = 0").agg(F.avg("predicted")).first()[0] < 0.01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "x" * 5000), (2, "1" * 5000)], "doc_id long, text string")
    fitted = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r["score"] for r in toxicity.score_toxicity(docs, fitted).collect()]
    assert len(scores) == 4 and all(0 <= s < 0.7 for s in scores)
    assert toxicity.score_toxicity(docs.limit(0), fitted).count() == 0
