"""Digit image queries against their reference SQL, and the neighbour search against brute force."""

import numpy as np
import pytest
from cairn.plans import digits, digits_sql
from tests.compare import assert_same_multiset, assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("digit_image_validate", ["image_id"]),
    ("digit_pixel_normalize", ["image_id"]),
    ("class_mean_intensity", ["exp_name", "version", "split", "label"]),
    ("digit_split_leakage", ["exp_name", "valid_version", "train_version"]),
    ("digit_knn_accuracy", ["label"]),
    ("digit_exemplar_lookup", ["request_id", "rank"]),
]


def _check(spark, folder, con, name, key):
    df = getattr(digits, name)(spark, folder)
    cols = df.columns
    sql = getattr(digits_sql, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), cols, key)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, duck, name, key):
    _check(spark, tables_dir, duck, name, key)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, key):
    _check(spark, odd_dir, duck_odd, name, key)


def test_version_load_matches(spark, tables_dir, duck):
    df = digits.dataset_version_load(spark, tables_dir)
    cols = df.columns
    assert_same_multiset(rows_of_spark(df, cols), rows_of_duck(duck, digits_sql.DATASET_VERSION_LOAD_SQL, cols))


def test_version_without_valid_split_loads_nothing(spark, tables_dir):
    gaps = digits.dataset_version_gaps(spark, tables_dir).collect()
    assert gaps, "the catalogue has a version with a single split"
    g = gaps[0]
    assert digits.dataset_version_load(spark, tables_dir, g.exp_name, g.version).count() == 0


def test_vote_takes_the_smallest_of_the_three_ids(spark, tables_dir):
    rows = digits.digit_exemplar_lookup(spark, tables_dir).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, []).append(r)
    assert by_request
    for request_rows in by_request.values():
        assert sorted(r.rank for r in request_rows) == [1, 2, 3]
        assert {r.vote_image_id for r in request_rows} == {min(r.image_id for r in request_rows)}
        ranked = sorted(request_rows, key=lambda r: r.rank)
        assert all(a.distance <= b.distance for a, b in zip(ranked, ranked[1:]))


def test_approximate_exemplar_is_close_to_exact(spark, tables_dir):
    exact = {r.request_id: r.distance for r in digits.digit_exemplar_lookup(spark, tables_dir).where("rank = 1").collect()}
    approx = {r.request_id: r.distance for r in digits.digit_exemplar_approx(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    same = sum(1 for k in exact if approx[k] == pytest.approx(exact[k], abs=1e-9))
    assert same >= 0.9 * len(exact)
    assert all(approx[k] <= 1.5 * exact[k] + 1e-9 for k in exact)
