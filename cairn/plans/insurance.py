"""Insurance feature queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.models import tabular
from cairn.models.preprocessing import PopulationStandardScaler
from cairn.operators import insurance as ins
from cairn.sources import io
from cairn.sources.tables import fresh_dir, read_table


def clean_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean, normalised row per policy: the training population."""
    return ins.clean(read_table(spark, tables_dir, "insurance"))


def insurance_clean(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """The training population; rows that can't be used go to the ``quarantine`` folder with the reason."""
    io.set_aside(ins.quarantine(read_table(spark, tables_dir, "insurance")), "insurance", quarantine)
    return clean_policies(spark, tables_dir)


def insurance_label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the categorical columns: sorted distinct values numbered from 0."""
    return ins.label_encoding(clean_policies(spark, tables_dir))


def insurance_standard_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """age, bmi and children standardised by the clean table's mean and population deviation."""
    clean = clean_policies(spark, tables_dir)
    cols = ins.NUMERIC
    scaler = PopulationStandardScaler(inputCols=cols, outputCols=[f"{c}_z" for c in cols]).fit(clean)
    return scaler.transform(clean).select(ins.KEY, *[f"{c}_z" for c in cols])


def insurance_holdout_split(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """Seeded 80/20 train/valid split of clean policies by a hash of the key."""
    return ins.holdout_split(clean_policies(spark, tables_dir), seed, fraction).select(ins.KEY, "split")


def insurance_kfold_assign(spark: SparkSession, tables_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    """Five cross-validation folds of clean policies by a seeded hash."""
    return ins.kfold_assign(clean_policies(spark, tables_dir), seed, k).select(ins.KEY, "fold")


def insurance_fold_transform(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per fold, codes and scaling fitted on the other folds and applied to all rows."""
    folded = ins.kfold_assign(clean_policies(spark, tables_dir), k=k)
    return ins.fold_transform(folded, k)


def split_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.holdout_split(clean_policies(spark, tables_dir))


def fitted_features(spark: SparkSession, tables_dir: str, save: bool = True):
    """The feature pipeline fitted on training rows, and the split clean rows.

    When ``save`` is true the fitted encoders and scaler are written under the
    session's work folder; the path is returned too.
    """
    rows = io.saved(split_clean(spark, tables_dir))  # read by every pass of the fits
    model = tabular.feature_pipeline().fit(rows.where(F.col("split") == "train"))
    path = None
    if save:
        path = fresh_dir(spark, "models", "insurance_features") + "/pipeline"
        model.write().overwrite().save(path)
    return model, rows, path


def insurance_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready features and label per policy, encoders and scaler fitted on train rows only."""
    model, rows, _ = fitted_features(spark, tables_dir)
    out = model.transform(rows)
    return out.select(ins.KEY, "split", tabular.feature_array().alias("features"), F.col(ins.LABEL).alias("label"))
