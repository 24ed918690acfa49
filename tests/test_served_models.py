"""Served models predict what the fitted ones do, all in one pass, and every request is logged once."""

import math

import numpy as np
import pytest

from cairn.models import served
from cairn.models.forecast import RidgeForecaster
from cairn.models.store import ModelStore
from cairn.plans import forecast


def forecaster(lags, value):
    coef = np.zeros((lags + 1, 24))
    coef[-2], coef[-1] = 1.0, value  # the last hour plus a constant
    return RidgeForecaster(72, 24, lags, 1.0, coef)


def test_each_request_gets_its_own_model(spark, tmp_path):
    """Made-up requests to three models, one of which was never stored."""
    store = ModelStore(str(tmp_path))
    served.publish(spark, store, "runs:/a", forecaster(24, 1.0))
    served.publish(spark, store, "runs:/b", forecaster(72, 2.0))
    series = [float(k) for k in range(72)]
    rows = [(k, f"runs:/{'abc'[k % 3]}", None, series) for k in range(30)] + [(99, None, "unknown_model", series), (98, "runs:/a", "wrong_length", [1.0])]
    requests = spark.createDataFrame(rows, "request_id long, model_uri string, error string, series array<double>").repartition(4)
    for size in (1, 1 << 20):
        models = served.stored(spark, store, ["runs:/a", "runs:/b", "runs:/c"], size)
        got = {r["request_id"]: r for r in served.predict(requests, models, "series", "forecast").collect()}
        assert len(got) == 32
        for k in range(30):
            error, want = (("missing_artifact", None), (None, [72.0 + k % 3] * 24))[k % 3 < 2]
            assert (got[k]["error"], got[k]["forecast"]) == (error, want)
        assert got[99]["error"] == "unknown_model" and got[98]["error"] == "wrong_length"
        assert got[99]["forecast"] is got[98]["forecast"] is None


def test_scoring_logs_each_request_once(spark, tables_dir, tmp_path):
    store, log = ModelStore(f"{tmp_path}/models"), f"{tmp_path}/log"
    champions = spark.read.parquet(f"{tables_dir}/champions.parquet")
    for (uri,) in champions.where("alias = 'production'").select("model_uri").distinct().collect():
        served.publish(spark, store, uri, forecaster(24, 0.0))
    for _ in range(2):
        scored = forecast.forecast_scoring_with(spark, tables_dir, store.root, log).collect()
    asked = spark.read.parquet(f"{tables_dir}/score_requests.parquet").where("endpoint = 'temperature'")
    entries = {r["request_id"]: r for r in spark.read.parquet(log).collect()}
    assert len(scored) == len(entries) == spark.read.parquet(log).count() == asked.select("request_id").distinct().count()
    for r in scored:
        entry = entries[r["request_id"]]
        assert entry["error"] == r["error"] and (entry["result"] is None) == (r["forecast"] is None) == (r["error"] is not None)
        assert r["forecast"] is None or len(r["forecast"]) == 24 and all(map(math.isfinite, r["forecast"]))


@pytest.mark.parametrize("uri", ["runs:/a/model", "gs://bucket/a b"])
def test_store_knows_what_it_has(spark, tmp_path, uri):
    store = ModelStore(f"file://{tmp_path}")
    assert not store.has(spark, uri)
    served.publish(spark, store, uri, forecaster(24, 0.0))
    assert store.has(spark, uri)
