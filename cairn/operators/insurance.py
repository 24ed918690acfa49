"""Tabular feature preparation: cleaning, category codes, scaling, splits and folds.

The insurance table has numeric columns, categorical text columns and the
``charges`` label.  Operators take the column lists as arguments; the defaults
are the insurance columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import first_error, merged_variance, seeded_hash, seeded_uniform, strip

KEY = "policy_id"
NUMERIC = ["age", "bmi", "children"]
CATEGORICAL = ["sex", "smoker", "region"]
LABEL = "charges"
# Model input order: the table's column order without the label.
FEATURE_ORDER = ["age", "sex", "bmi", "children", "smoker", "region"]

# Accepted values of the binary categories, after trimming and lower-casing.
ALLOWED = {"sex": ("male", "female"), "smoker": ("yes", "no")}

SEED = 42


def normalise_text(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Trim surrounding white space and lower-case the categorical columns."""
    for c in cols:
        df = df.withColumn(c, F.lower(strip(F.col(c))))
    return df


def clean_reason(df: DataFrame) -> F.Column:
    """The first reason a normalised row cannot be used for training, else NULL."""
    checks = [(F.col(c).isNull(), f"missing:{c}") for c in FEATURE_ORDER + [LABEL]]
    for c, values in ALLOWED.items():
        checks.append((~F.col(c).isin(*values), f"bad_value:{c}"))
    checks.append((F.col("region") == "", "bad_value:region"))
    return first_error(*checks)


def clean(insurance: DataFrame) -> DataFrame:
    """One clean, normalised row per policy; repeated rows are exact copies."""
    norm = normalise_text(insurance).withColumn("_reason", clean_reason(insurance))
    good = norm.where(F.col("_reason").isNull()).drop("_reason")
    return good.dropDuplicates([KEY]).select(KEY, *FEATURE_ORDER, LABEL)


def quarantine(insurance: DataFrame) -> DataFrame:
    """Rows set aside from training, with the first reason."""
    norm = normalise_text(insurance).withColumn("reason", clean_reason(insurance))
    return norm.where(F.col("reason").isNotNull())


def slice_errors(scored: DataFrame, bands: Sequence[str] = ("age", "bmi"), width: int = 10) -> DataFrame:
    """Errors of predicted charges per value of each feature; ``bands`` are grouped in steps of ``width``.

    ``scored`` has the features, the label and ``prediction``.  ``bias`` above
    zero means that customers are overcharged.
    """
    text = {c: (F.floor(F.col(c) / width) * width if c in bands else F.col(c)).cast("string") for c in FEATURE_ORDER}
    slices = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), t.alias("slice")) for c, t in text.items()]))
    error = F.col("prediction") - F.col(LABEL)
    return scored.select(slices.alias("s"), LABEL, error.alias("error")).groupBy("s.feature", "s.slice").agg(
        F.count("*").alias("policies"),
        F.avg(LABEL).alias("mean_charges"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"),
    )


def label_encoding(clean_rows: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(column_name, value, code): sorted distinct values numbered from 0 per column."""
    long = clean_rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("e")
    ).select("e.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def holdout_split(clean_rows: DataFrame, seed: int = SEED, fraction: float = 0.2) -> DataFrame:
    """'valid' when the seeded uniform value of the key is below ``fraction``, else 'train'."""
    u = seeded_uniform(KEY, seed)
    return clean_rows.withColumn("split", F.when(u < fraction, F.lit("valid")).otherwise(F.lit("train")))


def kfold_assign(clean_rows: DataFrame, seed: int = SEED, k: int = 5) -> DataFrame:
    """fold = seeded hash of the key modulo k."""
    return clean_rows.withColumn("fold", F.pmod(seeded_hash(KEY, seed), F.lit(k)).cast("int"))


def fold_transform(
    folded: DataFrame,
    k: int = 5,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
) -> DataFrame:
    """Per fold f: codes and scaling fitted on rows with fold != f, applied to every row.

    Fitting statistics never pass through the driver: per-fold sums and
    vocabularies are aggregated once and re-targeted to the k - 1 folds they
    train, so the cost is one pass whatever k is.
    """
    targets = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("f")
    rows = folded.select("*", targets).withColumn(
        "role", F.when(F.col("fold") == F.col("f"), F.lit("valid")).otherwise(F.lit("train"))
    )

    # Moments per own fold, merged again over the folds each one trains.
    moment = lambda c: F.struct(
        F.count(F.lit(1)).alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * F.count(F.lit(1))).alias("squares")
    )
    moments = folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), *[moment(c).alias(c) for c in numeric])
    stats = (
        moments.select("*", targets)
        .where(F.col("f") != F.col("fold"))
        .groupBy("f")
        .agg(
            *[(F.sum(F.col(f"{c}.mean") * F.col("n")) / F.sum("n")).alias(f"m_{c}") for c in numeric],
            *[F.collect_list(c).alias(c) for c in numeric],
        )
        .select("f", *[f"m_{c}" for c in numeric], *[F.sqrt(merged_variance(c, F.col(f"m_{c}"))).alias(f"d_{c}") for c in numeric])
    )
    # k rows: the fitted statistics of each fold.
    out = rows.join(F.broadcast(stats), "f")

    vocab_own = folded.select(
        "fold",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in categorical])).alias("e"),
    ).select("fold", "e.*").distinct()
    vocab = (
        vocab_own.select("*", targets)
        .where(F.col("f") != F.col("fold"))
        .select("f", "column_name", "value")
        .distinct()
    )
    vocab = vocab.withColumn(
        "code", (F.row_number().over(Window.partitionBy("f", "column_name").orderBy("value")) - 1).cast("int")
    )
    for c in categorical:
        v = vocab.where(F.col("column_name") == c).select("f", F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(v, ["f", c], "left")

    z = {}
    for c in numeric:
        d = F.col(f"d_{c}")
        z[c] = F.when(d == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - F.col(f"m_{c}")) / d)
    unseen = None
    for c in categorical:
        miss = F.col(f"{c}_code").isNull()
        unseen = miss if unseen is None else (unseen | miss)
    return out.select(
        F.col("f").alias("fold"),
        KEY,
        "role",
        *[z[c].alias(f"{c}_z") if c in numeric else F.col(f"{c}_code") for c in FEATURE_ORDER],
        F.when(unseen, F.lit("unseen_category")).alias("error"),
    )
