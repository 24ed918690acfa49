"""Corpus queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import chat, language_id, minhash_dedup, quality, toxicity, warc
from cairn.llm.decontamination import find_leaks
from cairn.llm.lexical_search import search
from cairn.llm.sentencepiece_fst import encode_texts
from cairn.llm.simhash_dedup import near_duplicates
from cairn.llm.suffix_dedup import remove_repeated_strings
from cairn.llm.window_dedup import remove_repeated_windows
from cairn.session import prepare_for_texts
from cairn.sources.tables import fresh_dir, read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_for_texts(spark)
    return read_table(spark, tables_dir, "documents")


def repeated_windows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat 13-word passages of earlier documents, and a digest of the rest."""
    found = remove_repeated_windows(_documents(spark, tables_dir))
    return found.select("doc_id", "dedup.n_words", "dedup.n_removed", F.sha2("dedup.kept_text", 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeat earlier 100-byte strings, and a digest of the rest."""
    found = remove_repeated_strings(_documents(spark, tables_dir))
    return found.select(
        "doc_id",
        "dedup.n_bytes",
        "dedup.n_removed",
        F.size("dedup.spans").cast("long").alias("n_spans"),
        F.sha2("dedup.kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash and the smallest document id of its near-duplicate group."""
    found = near_duplicates(_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its toxicity score; documents whose id hashes to 1 of 3 are held out of the fit."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and similarity of the best match."""
    return find_leaks(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def sentencepiece_model(folder: str | None = None) -> bytes:
    """The merge model's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sentencepiece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    found = encode_texts(_documents(spark, tables_dir), sentencepiece_model(tokenizer_dir))
    return found.select("doc_id", "n_pieces", "piece_ids", "round_trip")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality counts and whether it passes the rules of its language and source."""
    found = quality.judge(_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its predicted language; documents whose id hashes to 0 of 5 are held out of the fit."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to Zstandard WARC archives, equal ones as revisits, and list the records read back."""
    prepare_for_texts(spark)
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", payload.alias("payload"))
    path = f"{fresh_dir(spark, 'llm')}/archives"
    warc.write_archives(warc.with_revisits(pages), path, warc.train(pages))
    found = warc.read_archives(spark, path, payloads=False)
    return found.select(
        F.regexp_extract("record_id", r"(-?\d+)$", 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), F.regexp_extract("refers_to", r"(-?\d+)$", 1).try_cast("long")).alias("refers_to"),
        "error",
    )


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered for training."""
    prepare_for_texts(spark)
    return chat.format_conversations(read_table(spark, tables_dir, "conversations"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by weighted terms."""
    return search(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of texts that share at least 85 % of their 5-word shingles, and whether it stands for it."""
    found = minhash_dedup.near_duplicates(_documents(spark, tables_dir), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
