"""Model jobs: the laws their results must satisfy, reload determinism and row independence."""

import math
import tempfile
from types import SimpleNamespace

import numpy as np
import pytest

from cairn.models import digits as dm
from cairn.models import forecast as fc
from cairn.models.store import ModelStore
from cairn.plans import digit_models, digits, forecast, insurance, weather


def test_forecast_fit_beats_persistence(spark, tables_dir):
    fit = {r.station: r for r in forecast.forecast_fit(spark, tables_dir).collect()}
    base = {r.station: r.mae for r in weather.persistence_forecast_mae(spark, tables_dir).collect()}
    assert fit
    for st, r in fit.items():
        assert math.isfinite(r.test_mae) and math.isfinite(r.test_rmse)
        assert r.test_rmse >= r.test_mae >= 0
        assert r.test_mae <= 1.1 * base[st]
        assert r.train_windows > 0 and r.test_windows > 0


def test_forecaster_reload_predicts_the_same(spark, tables_dir):
    model, _, _ = forecast.fit_shared(forecast.chunks_by_split(spark, tables_dir))
    path = tempfile.mkdtemp(prefix="run-fc-") + "/m"
    model.save(path)
    again = fc.RidgeForecaster.load(path)
    x = np.random.default_rng(0).normal(10, 5, size=(5, 72))
    assert np.allclose(model.predict_array(x), again.predict_array(x))


def test_forecast_search_logs_and_flags_one_best(spark, tables_dir):
    rows = forecast.forecast_search(spark, tables_dir, trials=4).collect()
    assert len(rows) == 4 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.valid_mse == min(r.valid_mse for r in rows)


@pytest.fixture(scope="module")
def digit_model(spark, tables_dir):
    train = digit_models.normalized_split(spark, tables_dir, "train")
    return digit_models.fit_classifier(train), train


def test_digit_classifier_laws(spark, tables_dir):
    rows = digit_models.digit_classifier_fit(spark, tables_dir).collect()
    valid = digits.version_split(spark, tables_dir, "valid")
    counts = {r.label: r["count"] for r in valid.groupBy("label").count().collect()}
    assert {r.label: r.images for r in rows} == counts
    assert all(0 <= r.acc_percentage <= 100 for r in rows)
    total = sum(counts.values())
    correct = sum(r.acc_percentage * r.images / 100 for r in rows)
    assert correct / total > max(counts.values()) / total


def test_embedding_laws(spark, digit_model):
    model, train = digit_model
    rows = digit_models.neighbour_table(model, train).collect()
    again = {r.image_id: r.vec for r in digit_models.neighbour_table(model, train).collect()}
    for r in rows:
        v = np.asarray(r.vec)
        assert len(v) == 74 and np.all(np.isfinite(v))
        assert np.all(v[64:] >= 0) and abs(v[64:].sum() - 10.0) < 1e-9
        assert np.allclose(v, again[r.image_id])


def test_classify_explain_laws(spark, tables_dir, digit_model):
    model, train = digit_model
    table = digit_models.neighbour_table(model, train)
    champions = spark.createDataFrame(
        [("digits_main", "production", "r", "mlp", "loss", 1.0, "uri:dig", None)],
        "model_name string, alias string, run_id string, model_type string, metric string, metric_score double, "
        "model_uri string, updated_at timestamp_ntz",
    )
    req = spark.read.parquet(f"{tables_dir}/score_requests.parquet")
    resolved = digit_models.digit_requests(req, champions)
    out = digit_models.classify_explain(resolved, {"uri:dig": (model, table)}, train.select("image_id", "pixels")).collect()
    ok = [r for r in out if r.error is None]
    assert ok
    for r in ok:
        assert abs(sum(r.percentage) - 100.0) <= 0.1
        assert r.answer == r.percentage.index(max(r.percentage))
        assert len(r.xai_result) == 784
    assert all(r.percentage is None and r.xai_result is None for r in out if r.error is not None)


def test_model_store_paths_are_distinct():
    s = ModelStore("/tmp/x")
    assert s.path_for("runs:/a/model") != s.path_for("runs:/b/model")


def test_rows_that_many_passes_read_are_saved_once(spark, tables_dir):
    """No pass over them repeats the shuffle that removes copies."""
    read = [
        digit_models.normalized_split(spark, tables_dir, "train"),
        forecast.chunks_by_split(spark, tables_dir),
        insurance.fitted_features(spark, tables_dir, save=False)[1],
    ]
    for rows in read:
        assert rows.count() and "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_digit_model_of_several_uris_has_one_neighbour_table(spark, digit_model, tmp_path):
    model, train = digit_model
    uris = ["uri:a", "uri:b", "uri:c"]
    digit_models.publish(spark, ModelStore(str(tmp_path)), uris, model, digit_models.neighbour_table(model, train))
    assert len(list(tmp_path.glob(f"*/{digit_models.NEIGHBOURS_DIR}"))) == 1
    found = digit_models.load_digit_models(spark, [*uris, "uri:none"], str(tmp_path))
    assert list(found) == uris
    for classifier, table in found.values():
        assert classifier.weights == model.weights and table.count() == train.count()


def test_classifier_is_fitted_without_writing_gradients(spark, monkeypatch):
    """Spark adds up the gradients of five partitions or fewer in memory."""
    seen = []
    monkeypatch.setattr(digit_models.dm, "classifier", lambda *a, **b: SimpleNamespace(fit=lambda rows: seen.append(rows.rdd.getNumPartitions())))
    train = spark.range(0, 64, 1, 16).selectExpr("array(id * 0.1D) AS normalized", "1 AS label")
    digit_models.fit_classifier(train)
    assert seen == [5]
