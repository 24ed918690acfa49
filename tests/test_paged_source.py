"""The paged source against a fake fetcher served from stored landing pages."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cairn.operators import weather
from cairn.sources import paged


def test_fetch_stops_at_first_failure(spark, small_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(small_dir, "weather_pages.parquet"))
    good = weather.parse_pages(pages).where("good").select("station", "req_date", "body").dropDuplicates(["station", "req_date"])
    served = {(r.station, r.req_date): r.body for r in good.collect()}
    stations = sorted({k[0] for k in served})
    days = sorted({k[1] for k in served if k[0] == stations[0]})
    assert len(days) >= 3
    broken = (stations[0], days[1])

    calls = tmp_path / "calls"
    calls.mkdir()

    # A fake API made up for the test: it notes each call, replays stored bodies and fails on one day.
    def fetch(station, req_date, start_hh):
        with open(calls / f"{station}-{req_date}", "a") as f:
            f.write("x")
        if (station, req_date) == broken:
            return 503, None
        body = served.get((station, req_date))
        return (200, body) if body is not None else (200, '{"response":{"header":{"resultCode":"03"}}}')

    plan = spark.createDataFrame(
        [(s, d, "00") for s in stations for d in days], "station string, req_date string, start_hh string"
    )
    out = paged.fetch_pages(plan, fetch, poll_id=1, fetched_at=dt.datetime(2025, 1, 8, 6), partitions=4)
    rows = out.collect()
    first = sorted(r.req_date for r in rows if r.station == stations[0])
    assert first == days[:2]
    assert [r.http_status for r in rows if (r.station, r.req_date) == broken] == [503]
    # One call for each page, and none after a failure.
    assert {p.name: p.read_text() for p in calls.iterdir()} == {f"{r.station}-{r.req_date}": "x" for r in rows}
    again = paged.fetch_pages(plan, fetch, poll_id=1, fetched_at=dt.datetime(2025, 1, 8, 6))
    assert sorted(r.page_id for r in again.collect()) == sorted(r.page_id for r in rows)
    flat = weather.flatten_pages(out)
    assert flat.where(F.col("station") == stations[0]).count() > 0


def test_nothing_planned(spark):
    plan = spark.createDataFrame([], "station string, req_date string, start_hh string")
    assert paged.fetch_pages(plan, lambda *_: (200, None), poll_id=1, fetched_at=dt.datetime(2025, 1, 8, 6)).count() == 0
