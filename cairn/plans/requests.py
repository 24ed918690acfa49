"""Request validation queries over a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import missing_to_null
from cairn.operators import digits as digit_ops
from cairn.operators import insurance as ins
from cairn.operators import registry, serving, validation
from cairn.plans import digits, insurance, weather
from cairn.sources import io
from cairn.sources.tables import read_table


def _one_per_request(df: DataFrame, cols: list[str]) -> DataFrame:
    """Collapse repeated deliveries (exact copies) after the per-row work, on narrow rows."""
    return df.groupBy("request_id").agg(*[F.first(c).alias(c) for c in cols if c != "request_id"])


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request checked against its endpoint's contract, valid or rejected with a reason."""
    req = read_table(spark, tables_dir, "score_requests")
    checked = validation.validate_requests(req).select("request_id", "endpoint", "received_at", "valid", "error")
    return _one_per_request(checked, ["endpoint", "received_at", "valid", "error"]).select(
        "request_id", "endpoint", "received_at", "valid", "error"
    )


def request_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every request with its verdict; rejected ones go to the ``quarantine`` folder with payload and reason."""
    rejected = validation.validate_requests(read_table(spark, tables_dir, "score_requests")).where("not valid")
    io.set_aside(rejected.drop("valid").dropDuplicates(["request_id"]), "requests", quarantine)
    return checked_requests(spark, tables_dir)


def request_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily request counts per endpoint and validation outcome."""
    v = checked_requests(spark, tables_dir)
    return v.groupBy(
        "endpoint", F.to_date("received_at").alias("day"), F.coalesce("error", F.lit("ok")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("requests"))


def digit_request_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit requests parsed into 784 validated pixels, or the reason they are rejected."""
    req = read_table(spark, tables_dir, "score_requests").where(F.col("endpoint") == "digits")
    parsed = validation.parse_digit_requests(req).select("request_id", "pixels", "error")
    return _one_per_request(parsed, ["pixels", "error"]).select("request_id", "pixels", "error")


def named_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request with the model that it resolves to and its error, if any."""
    checked = validation.validate_requests(read_table(spark, tables_dir, "score_requests"))
    cols = ["endpoint", "received_at", "model_name", "error"]
    found = _one_per_request(checked.select("request_id", *cols), cols).withColumnRenamed("error", "_invalid")
    named = registry.resolve_models(found, read_table(spark, tables_dir, "champions"))
    return named.withColumn("error", F.coalesce("_invalid", "error"))


def request_latency_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests scored, rejected and sent to unknown models per model and day, and how long answers took."""
    return serving.latency_by_model(named_requests(spark, tables_dir), read_table(spark, tables_dir, "score_responses"))


def model_cache_plan(spark: SparkSession, tables_dir: str, hold_seconds: Sequence[int] = (5, 30, 600)) -> DataFrame:
    """How often callers wait for a model to load, and how long it stays in memory, by the idle time before it is dropped."""
    return serving.memory_plan(named_requests(spark, tables_dir).where(F.col("error").isNull()), hold_seconds)


def training_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values that the models of all endpoints were trained on: (endpoint, feature, value, n)."""
    policies = insurance.clean_policies(spark, tables_dir)
    numbers = policies.select(*[missing_to_null(F.col(c).cast("double")).alias(c) for c in ins.NUMERIC])
    numbers = numbers.unpivot([], ins.NUMERIC, "feature", "value").groupBy("feature", "value").agg(F.count("*").alias("n"))
    texts = policies.unpivot([], ins.CATEGORICAL, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    codes = texts.join(ins.label_encoding(policies), ["column_name", "value"])
    codes = codes.select(F.col("column_name").alias("feature"), F.col("code").cast("double").alias("value"), "n")
    temperatures = weather.weather_history_clean(spark, tables_dir).groupBy(F.col("tmp").alias("value")).agg(F.count("*").alias("n"))
    version = (F.col("exp_name") == digits.EXP_NAME) & (F.col("version") == digits.VERSION) & (F.col("split") == "train")
    images = digit_ops.tag_versions(digits.images(spark, tables_dir), digits.catalog(spark, tables_dir).where(version))
    means = digit_ops.valid_images(images).select(digit_ops.intensity().alias("value"), F.lit(1).cast("bigint").alias("n"))
    row = lambda df, endpoint, feature: df.select(F.lit(endpoint).alias("endpoint"), feature.alias("feature"), "value", "n")
    return (
        row(numbers.unionByName(codes), "insurance", F.col("feature"))
        .unionByName(row(temperatures, "temperature", F.lit("tmp")))
        .unionByName(row(means, "digits", F.lit("intensity")))
        .where(F.col("value").isNotNull())
    )


def serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint, feature and month, how far valid requests lie from the data that the models were trained on."""
    checked = validation.request_values(read_table(spark, tables_dir, "score_requests"))
    valid = _one_per_request(checked, ["endpoint", "received_at", "error", "values"]).where(F.col("error").isNull())
    month = F.to_date(F.date_trunc("month", "received_at")).alias("month")
    sent = valid.select("endpoint", month, F.inline("values")).withColumn("n", F.lit(1).cast("bigint"))
    return serving.input_skew(training_values(spark, tables_dir), sent, ins.CATEGORICAL)
