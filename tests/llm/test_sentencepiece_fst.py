"""Encoding against the sentencepiece library, and round trips."""

from __future__ import annotations

import os
import random

import pytest

from cairn.llm.sentencepiece_fst import Transducer, encode_texts


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_as_library(path, spark, tables_dir):
    import sentencepiece

    library, machine = sentencepiece.SentencePieceProcessor(model_file=path), Transducer(open(path, "rb").read())
    texts = [r[0] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("text").limit(150).collect()]
    r = random.Random(1)
    signs = "aab the in er 12  \n\t　é中文🙂ßÑ.,#_x"
    texts += ["".join(r.choice(signs) for _ in range(r.randrange(60))) for _ in range(500)]
    texts += ["", " ", "    a   b  ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 4, "\n\n\n    def f():\n        return 0"]
    for text in texts:
        ids = machine.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert machine.decode(ids) == text


def test_table(path, spark):
    docs = spark.createDataFrame([(None, None, 1), (2, "", 2), (3, "one▁two " * 9000, 3)], "doc_id long, text string, n_pieces int")
    got = {r["doc_id"]: r for r in encode_texts(docs, open(path, "rb").read()).collect()}
    assert got[None]["n_pieces"] == got[2]["n_pieces"] == 0
    assert all(r["round_trip"] for r in got.values()) and len(got[3]["piece_ids"]) == got[3]["n_pieces"] > 9000
    assert encode_texts(docs.limit(0), open(path, "rb").read()).count() == 0


def test_texts_are_cut_where_no_piece_reaches_across(path):
    machine = Transducer(open(path, "rb").read())
    assert machine.units.findall("▁the.\nAnd▁▁дом,▁x1") == ["▁the", ".", "\n", "And", "▁▁дом", ",", "▁x", "1"]
    for piece in machine.ids:
        assert machine.units.findall(piece) == [piece]
