"""Digit images: validation, normalisation, intensities and versioned loading.

Images are ``pixels: array<smallint>`` in row-major order.  Image size is a
parameter; the defaults describe 28 x 28 grey-scale digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import first_error

PIXELS = 784
PIXEL_MAX = 255
CLASSES = 10
# Normalisation of the classifier input: (p / 255 - mean) / std.
NORM_MEAN = 0.1307
NORM_STD = 0.3081


def image_reason(pixels: int = PIXELS, classes: int = CLASSES) -> F.Column:
    """The first failing check of an image row, else NULL."""
    label = F.col("label")
    px = F.col("pixels")
    # Built-in array functions instead of a per-element lambda: a NULL pixel
    # shortens the compacted array, and the extremes bound every value.
    bad_pixel = (F.size(F.array_compact(px)) != F.size(px)) | (F.array_min(px) < 0) | (F.array_max(px) > PIXEL_MAX)
    return first_error(
        (label.isNull(), "missing_label"),
        ((label < 0) | (label >= classes), "bad_label"),
        (F.coalesce(F.size("pixels") != pixels, F.lit(True)), "wrong_length"),
        (bad_pixel, "pixel_out_of_range"),
    )


def image_verdicts(images: DataFrame, pixels: int = PIXELS) -> DataFrame:
    """One verdict per image_id: valid, the first failing reason, and the number of copies.

    Checks run per row before the shuffle, so only narrow rows move.
    """
    checked = images.select("image_id", "path", image_reason(pixels).alias("reason"))
    return checked.groupBy("image_id").agg(
        F.first("path").alias("path"),
        F.first("reason", ignorenulls=False).alias("reason"),
        F.count(F.lit(1)).alias("copies"),
    ).select("image_id", "path", F.col("reason").isNull().alias("valid"), "reason", "copies")


def valid_images(images: DataFrame, pixels: int = PIXELS) -> DataFrame:
    """Rows that pass every check, one per image_id."""
    return images.where(image_reason(pixels).isNull()).dropDuplicates(["image_id"])


def quarantined_images(images: DataFrame, pixels: int = PIXELS) -> DataFrame:
    """Rows that fail a check, with the reason."""
    return images.withColumn("reason", image_reason(pixels)).where(F.col("reason").isNotNull())


def normalized(pixels_col: str = "pixels") -> F.Column:
    return F.transform(pixels_col, lambda x: (x.cast("double") / PIXEL_MAX - NORM_MEAN) / NORM_STD)


def intensity(pixels_col: str = "pixels") -> F.Column:
    """Mean raw pixel value of an image."""
    total = F.aggregate(pixels_col, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))
    return total / F.size(pixels_col)


def tag_versions(images: DataFrame, catalog: DataFrame) -> DataFrame:
    """Images joined to the catalogue on path; unregistered paths are left out.

    The catalogue has one row per registered file, so it is broadcast.
    """
    cat = catalog.select("path", "exp_name", "version", "split")
    return images.join(F.broadcast(cat), "path")


def class_mean_intensity(images: DataFrame, catalog: DataFrame) -> DataFrame:
    """Image count and mean intensity per (exp_name, version, split, label), of valid images, one per image_id.

    Images are measured first, so that their pixels aren't shuffled.
    """
    valid = images.where(image_reason().isNull()).select("image_id", "path", "label", intensity().alias("_i"))
    tagged = tag_versions(valid.dropDuplicates(["image_id"]), catalog)
    return tagged.groupBy("exp_name", "version", "split", "label").agg(
        F.count(F.lit(1)).alias("images"), F.avg("_i").alias("mean_intensity")
    )


def complete_versions(catalog: DataFrame, splits=("train", "valid")) -> DataFrame:
    """Catalogue rows of versions that register every split in ``splits``."""
    have = catalog.groupBy("exp_name", "version").agg(
        *[F.count_if(F.col("split") == s).alias(f"_n_{s}") for s in splits]
    )
    ok = None
    for s in splits:
        c = F.col(f"_n_{s}") > 0
        ok = c if ok is None else (ok & c)
    return catalog.join(have.where(ok).select("exp_name", "version"), ["exp_name", "version"])


def catalog_gaps(catalog: DataFrame, splits=("train", "valid")) -> DataFrame:
    """(exp_name, version, missing_split) for every version lacking a split."""
    versions = catalog.select("exp_name", "version").distinct()
    wanted = versions.select("*", F.explode(F.array(*[F.lit(s) for s in splits])).alias("missing_split"))
    present = catalog.select("exp_name", "version", F.col("split").alias("missing_split"))
    return wanted.join(present, ["exp_name", "version", "missing_split"], "left_anti")


def load_version(images: DataFrame, catalog: DataFrame, exp_name: str, version: int) -> DataFrame:
    """Image rows of a registered dataset version, tagged with split; empty unless complete."""
    cat = complete_versions(catalog.where((F.col("exp_name") == exp_name) & (F.col("version") == version)))
    out = tag_versions(images, cat)
    return out.select("image_id", "path", "label", "pixels", "exp_name", "version", "split")


def split_leakage(images: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validation images that also occur among training images, for each pair of an experiment's versions.

    Only valid images count, one per image_id.  They are compared by a digest of their pixels, and copies are counted
    before the join, so an image that is everywhere is one row per version.
    """
    digest = F.sha2(F.concat_ws(",", F.col("pixels").cast("array<string>")), 256).alias("digest")
    valid = images.where(image_reason().isNull()).select("image_id", "path", "label", digest).dropDuplicates(["image_id"])
    tagged = tag_versions(valid, catalog)
    side = lambda split: tagged.where(F.col("split") == split)
    train = side("train").groupBy("exp_name", F.col("version").alias("train_version"), "digest").agg(
        F.min("label").alias("lowest"), F.max("label").alias("highest")
    )
    held = side("valid").groupBy("exp_name", F.col("version").alias("valid_version"), "digest", "label").agg(F.count("*").alias("n"))
    other = (F.col("lowest") != F.col("label")) | (F.col("highest") != F.col("label"))
    found = held.join(train, ["exp_name", "digest"]).groupBy("exp_name", "valid_version", "train_version").agg(
        F.sum("n").alias("leaked"), F.sum(F.when(other, F.col("n")).otherwise(0)).alias("relabelled")
    )
    sizes = held.groupBy("exp_name", "valid_version").agg(F.sum("n").alias("images"))
    versions = lambda split: catalog.where(F.col("split") == split).select("exp_name", F.col("version").alias(f"{split}_version")).distinct()
    pairs = versions("valid").join(versions("train"), "exp_name")
    none = F.lit(0).cast("bigint")
    return pairs.join(sizes, ["exp_name", "valid_version"], "left").join(found, ["exp_name", "valid_version", "train_version"], "left").select(
        "exp_name", "valid_version", "train_version", *[F.coalesce(c, none).alias(c) for c in ("images", "leaked", "relabelled")]
    )
