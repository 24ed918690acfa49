"""Digit image queries over a folder of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import digits, neighbors, validation
from cairn.sources import files, io
from cairn.sources.tables import read_table

log = logging.getLogger(__name__)

# The dataset version the classifier and its explanations are pinned to.
EXP_NAME = "digits"
VERSION = 3


def images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "digit_images")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dataset_versions")


def digit_image_validate(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """One verdict per image; rows without a usable label and exactly 784 pixels in range go to the ``quarantine`` folder."""
    io.set_aside(digits.quarantined_images(images(spark, tables_dir)), "digit_images", quarantine)
    return digits.image_verdicts(images(spark, tables_dir))


def digit_pixel_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid images scaled to the classifier's normalised input range."""
    v = digits.valid_images(images(spark, tables_dir))
    return v.select("image_id", "label", digits.normalized().alias("normalized"))


def class_mean_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw intensity per dataset version, split and class."""
    return digits.class_mean_intensity(images(spark, tables_dir), catalog(spark, tables_dir))


def digit_split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many validation images of each dataset version also occur in the training data of each version."""
    return digits.split_leakage(images(spark, tables_dir), catalog(spark, tables_dir))


def dataset_version_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered versions that lack a train or a valid file."""
    return digits.catalog_gaps(catalog(spark, tables_dir))


def report_gaps(catalogue: DataFrame) -> None:
    """Log every registered version that lacks a train or a valid file."""
    for row in digits.catalog_gaps(catalogue).orderBy("exp_name", "version").toLocalIterator():
        log.warning("%s version %s has no %s file and is not loaded", *row)


def dataset_version_load(
    spark: SparkSession, tables_dir: str, exp_name: str = EXP_NAME, version: int = VERSION
) -> DataFrame:
    """All image rows of a registered version, tagged with split; reported and empty if a split is missing."""
    wanted = (F.col("exp_name") == exp_name) & (F.col("version") == version)
    report_gaps(catalog(spark, tables_dir).where(wanted))
    return digits.load_version(images(spark, tables_dir), catalog(spark, tables_dir), exp_name, version)


def load_registered_files(catalogue: DataFrame, root: str | None = None) -> DataFrame:
    """Image rows of every complete dataset version, read from its registered CSV files.

    All files are read in one scan, and each row learns its version from the
    file that it came from.  Versions that lack a split are reported and left
    out.  With ``root``, files are looked up below it (see ``files.place``)
    instead of at their registered addresses.
    """
    report_gaps(catalogue)
    rows = digits.complete_versions(catalogue).select("path", "exp_name", "version", "split")
    places = {row["path"]: files.place(row["path"], root) for row in rows.select("path").distinct().toLocalIterator()}
    return digits.tag_versions(files.scan_images(catalogue.sparkSession, places), rows).select(
        "exp_name", "version", "split", "label", "pixels"
    )


def version_split(spark: SparkSession, tables_dir: str, split: str, exp_name: str = EXP_NAME, version: int = VERSION):
    """Valid images of one split of a complete version, one per image_id."""
    loaded = digits.load_version(images(spark, tables_dir), catalog(spark, tables_dir), exp_name, version)
    return digits.valid_images(loaded.where(F.col("split") == split))


def digit_knn_accuracy(
    spark: SparkSession, tables_dir: str, exp_name: str = EXP_NAME, version: int = VERSION, k: int = 3
) -> DataFrame:
    """Per-class accuracy of a k-nearest-neighbour vote from the version's training images."""
    train = version_split(spark, tables_dir, "train", exp_name, version)
    valid = version_split(spark, tables_dir, "valid", exp_name, version)
    nn = neighbors.exact_knn(
        valid.select(F.col("image_id").alias("qid"), F.col("pixels").alias("vec")),
        train.select(F.col("image_id").alias("cid"), F.col("pixels").alias("vec"), "label"),
        k,
    )
    pred = neighbors.majority_vote(nn)
    truth = valid.select(F.col("image_id").alias("qid"), "label")
    scored = truth.join(pred, "qid", "left")
    out = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )
    return out.withColumn("acc_percentage", 100.0 * F.col("correct") / F.col("images"))


def parsed_digit_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit requests whose pixel text parses, one per request_id."""
    req = read_table(spark, tables_dir, "score_requests").where(F.col("endpoint") == "digits")
    parsed = validation.parse_digit_requests(req)
    # Collapse copies first: a filter on the error above the aggregate is not
    # pushed into the parsing projection, so every check runs once per row.
    one = parsed.groupBy("request_id").agg(F.first("pixels").alias("pixels"), F.first("error").alias("error"))
    return one.where(F.col("error").isNull()).select("request_id", "pixels")


def digit_exemplar_lookup(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three nearest training images of the pinned version for each valid digit request."""
    train = version_split(spark, tables_dir, "train")
    queries = parsed_digit_requests(spark, tables_dir)
    nn = neighbors.exact_knn(
        queries.select(F.col("request_id").alias("qid"), F.col("pixels").alias("vec")),
        train.select(F.col("image_id").alias("cid"), F.col("pixels").alias("vec"), "label"),
        k,
    )
    vote = F.min("cid").over(Window.partitionBy("qid"))
    pixels = train.select(F.col("image_id").alias("cid"), "pixels")
    # Pixels join last, so that they aren't shuffled with every answer.
    return nn.withColumn("vote_image_id", vote).join(pixels, "cid").select(
        F.col("qid").alias("request_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("cid").alias("image_id"),
        "label",
        "distance",
        "pixels",
        "vote_image_id",
    )


def digit_exemplar_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate nearest training exemplar per valid digit request, with its exact distance."""
    train = version_split(spark, tables_dir, "train")
    queries = parsed_digit_requests(spark, tables_dir)
    nn = neighbors.approx_nearest(
        queries.select(F.col("request_id").alias("qid"), F.col("pixels").alias("vec")),
        train.select(F.col("image_id").alias("cid"), F.col("pixels").alias("vec"), "label"),
    )
    return nn.select(F.col("qid").alias("request_id"), F.col("cid").alias("image_id"), "label", "distance")
