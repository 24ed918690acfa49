"""Insurance feature queries against their reference SQL, and the stated examples."""

import pytest

from cairn.models.preprocessing import PopulationStandardScaler, SortedCategoryEncoder
from cairn.operators import insurance as ins
from cairn.plans import insurance, insurance_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("insurance_clean", ["policy_id"], 1e-12),
    ("insurance_label_encoding", ["column_name", "value"], 1e-12),
    ("insurance_standard_scaling", ["policy_id"], 1e-9),
    ("insurance_holdout_split", ["policy_id"], 1e-12),
    ("insurance_kfold_assign", ["policy_id"], 1e-12),
    ("insurance_fold_transform", ["fold", "policy_id"], 1e-7),
    ("insurance_feature_matrix", ["policy_id"], 1e-9),
]


def _check(spark, folder, con, name, key, tol):
    df = getattr(insurance, name)(spark, folder)
    cols = df.columns
    sql = getattr(insurance_sql, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), cols, key, rel=tol, abs_=tol)


@pytest.mark.parametrize("name,key,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, duck, name, key, tol):
    _check(spark, tables_dir, duck, name, key, tol)


@pytest.mark.parametrize("name,key,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, key, tol):
    _check(spark, odd_dir, duck_odd, name, key, tol)


def test_scaling_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    z = PopulationStandardScaler(inputCols=["x"], outputCols=["z"]).fit(df).transform(df)
    got = sorted(r.z for r in z.collect())
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    zc = PopulationStandardScaler(inputCols=["x"], outputCols=["z"]).fit(const).transform(const)
    assert [r.z for r in zc.collect()] == [0.0, 0.0]


def test_encoding_example(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",)], "c string")
    codes = SortedCategoryEncoder(inputCols=["c"], outputCols=["k"]).fit(df).transform(df)
    assert [r.k for r in codes.collect()] == [1, 1, 0]


def test_hash_matches_stated_value(spark):
    from cairn.functions.columns import seeded_hash

    row = spark.createDataFrame([(7,)], "policy_id long").select(seeded_hash("policy_id", 42).alias("h")).first()
    assert row.h == 1409445407


def test_folds_partition_the_clean_rows(spark, tables_dir):
    clean = insurance.insurance_clean(spark, tables_dir)
    folds = insurance.insurance_kfold_assign(spark, tables_dir)
    assert folds.count() == clean.count() == folds.select("policy_id").distinct().count()
    assert {r.fold for r in folds.select("fold").distinct().collect()} <= set(range(5))
    again = ins.kfold_assign(clean.repartition(3)).select("policy_id", "fold")
    assert sorted(again.collect()) == sorted(folds.collect())
