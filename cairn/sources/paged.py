"""A paged JSON source: fetch each station's planned days in order, up to its first failure.

The plan comes from :func:`cairn.operators.weather.backfill_plan`.  Days are
fetched in waves: one page of every station that is still going, in parallel.
A wave is stored before it is judged, so no page is asked for twice, and a
station whose page is unusable takes no part in the next wave.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators import weather
from cairn.sources.io import write_snapshot
from cairn.sources.tables import fresh_dir

PAGE_SCHEMA = "page_id long, poll_id long, station string, req_date string, start_hh string, " \
    "fetched_at timestamp_ntz, http_status int, body string"


def fetch_pages(
    plan: DataFrame,
    fetch: Callable[[str, str, str], tuple[int, str | None]],
    poll_id: int,
    fetched_at: dt.datetime,
    partitions: int | None = None,
) -> DataFrame:
    """Landing-page rows for a poll: one per fetched day, up to and with each station's first failure.

    ``fetch(station, req_date, start_hh)`` returns (HTTP status, body text).
    ``page_id`` is a hash of (poll, station, day), so a replayed poll gives
    the same ids.  ``partitions`` is the number of pages fetched at a time.
    """
    spark, folder = plan.sparkSession, fresh_dir(plan.sparkSession, "pages")
    page_id = F.xxhash64(F.lit(poll_id).cast("long"), "station", "req_date").alias("page_id")
    day = F.row_number().over(Window.partitionBy("station").orderBy("req_date")).alias("wave")
    numbered = plan.select(page_id, "station", "req_date", "start_hh", day)
    days = spark.read.parquet(write_snapshot(numbered, f"{folder}/plan"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for pdf in batches:
            answers = [fetch(*asked) for asked in zip(pdf["station"], pdf["req_date"], pdf["start_hh"], strict=True)]
            yield pdf.assign(
                poll_id=poll_id,
                fetched_at=pd.Timestamp(fetched_at),
                http_status=[int(status) for status, _ in answers],
                body=[body for _, body in answers],
            )

    pages = spark.createDataFrame([], PAGE_SCHEMA)
    for wave in range(1, (days.agg(F.max("wave")).first()[0] or 0) + 1):
        asked = days.where(F.col("wave") == wave).drop("wave")
        if wave > 1:
            asked = asked.join(weather.parse_pages(got).where("good").select("station"), "station", "left_semi")
        asked = asked.repartition(partitions or spark.sparkContext.defaultParallelism, "station")
        got = spark.read.parquet(write_snapshot(asked.mapInPandas(run, PAGE_SCHEMA), f"{folder}/wave={wave}"))
        if got.isEmpty():
            break
        pages = spark.read.schema(PAGE_SCHEMA).parquet(*[f"{folder}/wave={k}" for k in range(1, wave + 1)])
    return pages
