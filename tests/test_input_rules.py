"""Rules for what counts as valid input, on rows made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cairn.operators import insurance, weather
from cairn.sources import io
from cairn.streaming import jobs


def page(**values):
    item = {"tm": "2025-01-01 00:00", "ta": "1.5", **values}
    return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [item]}}}})


def pages(spark, bodies):
    rows = [(i, 1, "90", "20250101", "00", None, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, jobs.PAGE_SCHEMA)


def test_text_after_the_page_makes_it_bad(spark):
    good = page()
    frame = pages(spark, [good, good + " oops", good + "}", good[:-5], good + "," + good, f" {good}\n"])
    assert [r["good"] for r in weather.parse_pages(frame).orderBy("page_id").collect()] == [True, False, False, False, False, True]


@pytest.mark.parametrize(("text", "value", "malformed"), [("NaN", None, 1), ("Infinity", None, 1), ("1d", None, 1), (" \t", None, 0), ("\t-2.5e1 ", -25.0, 0), (".5", 0.5, 0)])
def test_numbers(spark, text, value, malformed):
    row = weather.flatten_pages(pages(spark, [page(ta=text)])).first()
    assert (row["tmp"], row["malformed"]) == (value, malformed)


def test_insurance_text_is_stripped(spark):
    row = insurance.normalise_text(spark.createDataFrame([("Male\t", "\nNO", " east ")], "sex string, smoker string, region string")).first()
    assert tuple(row) == ("male", "no", "east")


def test_upsert_keeps_stored_nulls(spark):
    current = spark.createDataFrame([(1, None, 1.0)], "k int, made string, score double")
    changes = spark.createDataFrame([(1, "new", 2.0), (2, "new", 3.0)], current.schema)
    got = sorted(map(tuple, io.upsert(current, changes, ["k"], ["score"]).collect()))
    assert got == [(1, None, 2.0), (2, "new", 3.0)]


def test_poll_in_many_micro_batches(spark, small_dir, tmp_path):
    source = spark.read.parquet(os.path.join(small_dir, "weather_pages.parquet"))
    polls = [r[0] for r in weather.parse_pages(source).where("good").select("poll_id").distinct().orderBy("poll_id").limit(2).collect()]
    source = source.where(F.col("poll_id").isin(polls))
    obs = spark.read.parquet(os.path.join(small_dir, "weather_obs.parquet"))
    source.coalesce(1).write.parquet(f"{tmp_path}/one")
    source.repartition(3, "page_id").write.parquet(f"{tmp_path}/many")
    got = {}
    for name, files in (("one", None), ("many", 1)):
        jobs.weather_ingest(spark, f"{tmp_path}/{name}", obs, f"{tmp_path}/out_{name}", 1.0, max_files=files)
        got[name] = sorted(map(str, jobs.ingest_result(spark, f"{tmp_path}/out_{name}").collect()))
    assert got["one"] and got["one"] == got["many"]
    jobs.weather_ingest(spark, f"{tmp_path}/many", obs, f"{tmp_path}/out_many", 1.0, max_files=1)
    assert jobs.ingest_result(spark, f"{tmp_path}/out_many").count() == len(got["many"])
