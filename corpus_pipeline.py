"""The corpus pipeline: from raw documents to token ids.

Each stage takes all documents that the one before it kept, and its decisions
take effect: toxic documents go, one document of each near-duplicate group
stays, repeated strings are cut out, documents with benchmark items go, and the
rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import toxicity
from cairn.llm.decontamination import find_leaks
from cairn.llm.queries import sentencepiece_model
from cairn.llm.repeats import saved
from cairn.llm.sentencepiece_fst import encode_texts
from cairn.llm.simhash_dedup import near_duplicates
from cairn.llm.suffix_dedup import as_text, remove_repeated_strings
from cairn.session import prepare_for_texts
from cairn.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under 0.7 for toxicity."""
    prepare_for_texts(spark)
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key``.

    It is the document id where every row has one of its own.  Otherwise rows are
    numbered, and written so that every read sees the same numbers.
    """
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    return saved(docs.withColumn("row_key", F.monotonically_increasing_id()))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; one without an id stays only if none has any."""
    prepare_for_texts(spark)
    rows = with_row_key(docs)
    groups = near_duplicates(rows, id_column="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    groups = saved(groups.join(rows.select("row_key", "doc_id"), "row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.groupBy("component_id").agg(first.alias("row_key"))
    copies = groups.join(kept, "row_key", "left_anti").select("row_key")
    return rows.join(copies, "row_key", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the 100-byte strings that occur earlier."""
    prepare_for_texts(spark)
    found = remove_repeated_strings(with_row_key(docs), id_column="row_key").withColumn("text", F.when(F.col("text").isNotNull(), as_text("dedup.kept")))
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.withColumn("n_chars", size).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    prepare_for_texts(spark)
    rows = with_row_key(docs)
    leaks = find_leaks(rows.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(leaks, "row_key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    prepare_for_texts(spark)
    return encode_texts(docs, sentencepiece_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written as Parquet and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
