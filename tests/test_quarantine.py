"""Rows that a job can't use are set aside with a reason; JSON must be the whole text."""

from cairn.operators import weather
from cairn.plans import digits, insurance, requests
from tests.test_input_rules import page, pages


def ids(df, key):
    return {r[0] for r in df.select(key).distinct().collect()}


def test_every_row_is_used_or_set_aside(spark, tables_dir, tmp_path):
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    clean = ids(insurance.insurance_clean(spark, tables_dir, f"{tmp_path}/policies"), "policy_id")
    every = ids(spark.read.parquet(f"{tables_dir}/insurance.parquet"), "policy_id")
    assert clean | ids(read("policies"), "policy_id") == every and read("policies").where("reason is null").isEmpty()

    verdicts = requests.request_validation(spark, tables_dir, f"{tmp_path}/requests")
    aside = read("requests")
    assert ids(verdicts.where("not valid"), "request_id") == ids(aside, "request_id") != set()
    assert aside.where("error is null or payload is null").isEmpty()

    verdicts = digits.digit_image_validate(spark, tables_dir, f"{tmp_path}/images")
    assert ids(verdicts.where("not valid"), "image_id") == ids(read("images"), "image_id") != set()


def test_page_is_one_json_value(spark):
    good = page()
    frame = pages(spark, [good, good + "] x", good + ',{"end_mark":""}] x', None, good + "\n"])
    assert [r["good"] for r in weather.parse_pages(frame).orderBy("page_id").collect()] == [True, False, False, False, True]
