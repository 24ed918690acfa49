"""Hourly weather ingest: landing pages, stored history and its cleaning.

Landing pages hold the JSON text of an observation API, one request per station
and day.  These operators parse the pages, turn them into typed hourly rows,
compare them with stored history and clean that history.  Every operator is a
plain DataFrame transformation keyed by station, so many stations run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F

from cairn.functions.columns import NUMBER_PATTERN, missing_to_null, strip

# Stored measure columns, in table order.
FEATURES = ["tmp", "precip", "wd", "ws", "p", "mslp", "rh"]

# Page item field -> stored column.  Fields are matched by these names, never
# by their position in the item.
ITEM_FIELDS = {
    "ta": "tmp",
    "rn": "precip",
    "wd": "wd",
    "ws": "ws",
    "pa": "p",
    "ps": "mslp",
    "hm": "rh",
}

# Item field whose blank value means "no rain" rather than "missing".
BLANK_IS_ZERO = "rn"

# The part of the page envelope we read, and the mark set behind it; other fields are ignored.
PAGE_SCHEMA = (
    "struct<response: struct<header: struct<resultCode: string>, "
    "body: struct<items: struct<item: array<map<string, string>>>>>, end_mark: string>"
)

# Status and result code of a usable page.
OK_STATUS = 200
OK_RESULT_CODE = "00"

# Item time text: 'yyyy-MM-dd HH:mm'.
ITEM_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"




def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``good`` and ``items`` (the item array of good pages) to each page row.

    A page is good when the HTTP status is 200 and the body is JSON whose
    result code is '00' and whose item list is an array.
    """
    # As the first of two array elements, with its own hash as the second, so
    # that any text after the page's JSON makes it bad.
    mark = F.sha2("body", 256)
    text = F.concat(F.lit("["), "body", F.lit(',{"end_mark":"'), mark, F.lit('"}]'))
    docs = F.from_json(text, f"array<{PAGE_SCHEMA}>")
    doc = F.when(F.get(docs, F.lit(1))["end_mark"] == mark, F.get(docs, F.lit(0)))
    items = doc["response"]["body"]["items"]["item"]
    good = (
        (F.col("http_status") == OK_STATUS)
        & (doc["response"]["header"]["resultCode"] == OK_RESULT_CODE)
        & items.isNotNull()
    )
    good = F.coalesce(good, F.lit(False))
    return pages.withColumn("good", good).withColumn("items", F.when(good, items))


def fetch_status(pages: DataFrame) -> DataFrame:
    """Per poll and station: pages fetched, usable pages, items and where the run stopped."""
    parsed = parse_pages(pages).select(
        "poll_id",
        "station",
        "page_id",
        "req_date",
        "good",
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"),
    )
    # Copies share page_id; collapse them on narrow rows, not on page bodies.
    per_page = parsed.groupBy("poll_id", "station", "page_id").agg(
        F.first("req_date").alias("req_date"),
        F.first("good").alias("good"),
        F.first("n_items").alias("n_items"),
    )
    return per_page.groupBy("poll_id", "station").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("good").alias("good_pages"),
        F.sum(F.when(F.col("good"), F.col("n_items")).otherwise(0)).cast("bigint").alias("items"),
        F.min(F.when(~F.col("good"), F.col("req_date"))).alias("first_bad_date"),
        F.max(F.when(F.col("good"), F.col("req_date"))).alias("last_good_date"),
    )


def _item_value(item: Column, field: str) -> tuple[Column, Column]:
    """Typed value and a 0/1 malformed flag for one item field."""
    raw = item[field]
    text = strip(raw)
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    blank = F.lit(0.0) if field == BLANK_IS_ZERO else F.lit(None).cast("double")
    value = F.when(raw.isNull(), F.lit(None).cast("double")).when(text == "", blank).otherwise(number)
    bad = (raw.isNotNull() & (text != "") & number.isNull()).cast("int")
    return value, bad


def page_items(pages: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every item of every good page as a typed candidate row.

    Columns: station, time, the measures, malformed, page_id, fetched_at, pos.
    Items whose time does not parse are dropped.
    """
    parsed = parse_pages(pages).where("good")
    exploded = parsed.select(
        *by,
        "station",
        "page_id",
        "fetched_at",
        F.posexplode("items").alias("pos", "item"),
    )
    item = F.col("item")
    tm = item["tm"]
    time = F.when(tm.rlike(ITEM_TIME_PATTERN), tm.try_cast("timestamp_ntz"))
    cols = [*by, F.col("station"), time.alias("time")]
    flags = []
    for field, name in ITEM_FIELDS.items():
        value, bad = _item_value(item, field)
        cols.append(value.alias(name))
        flags.append(bad)
    malformed = flags[0]
    for f in flags[1:]:
        malformed = malformed + f
    cols += [malformed.alias("malformed"), "page_id", "fetched_at", "pos"]
    return exploded.select(*cols).where(F.col("time").isNotNull())


def flatten_pages(pages: DataFrame, by: tuple[str, ...] = (), also: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per (station, time), from the latest fetched page holding it.

    Ties on fetch time go to the larger page_id.  Repeated deliveries of a page
    give identical candidates, so no separate de-duplication pass is needed.
    ``by`` adds page columns (such as poll_id) that keep separate choices, and
    ``also`` names columns of the chosen page to add (such as fetched_at).
    """
    items = page_items(pages, by)
    payload = F.struct(*FEATURES, "malformed", "page_id", *also)
    order = F.struct("fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"))
    chosen = items.groupBy(*by, "station", "time").agg(F.max_by(payload, order).alias("r"))
    return chosen.select(
        *by, "station", "time", *[F.col(f"r.{c}").alias(c) for c in [*FEATURES, "malformed", "page_id", *also]]
    )


def high_water_mark(obs: DataFrame) -> DataFrame:
    """Newest and oldest stored hour per station, with stored row and hour counts."""
    return obs.groupBy("station").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("newest_time"),
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("time").alias("hours"),
    )


def backfill_plan(obs: DataFrame, now) -> DataFrame:
    """Day-by-day page requests from the hour after each station's mark to yesterday.

    ``now`` is a local wall-clock timestamp (a ``datetime`` or a string).  The
    last hour asked for is 23:00 on the day before ``date(now)``.
    """
    now_c = F.lit(now).cast("timestamp_ntz")
    marks = obs.groupBy("station").agg(F.max("time").alias("mark"))
    start = F.col("mark") + F.expr("INTERVAL 1 HOUR")
    end = F.date_sub(F.to_date(now_c), 1).cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS")
    todo = marks.select("station", start.alias("start"), end.alias("end")).where(F.col("start") <= F.col("end"))
    days = todo.select(
        "station",
        "start",
        F.explode(F.sequence(F.to_date("start"), F.to_date("end"), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    start_hh = F.when(
        F.col("day") == F.to_date("start"), F.lpad(F.hour("start").cast("string"), 2, "0")
    ).otherwise(F.lit("00"))
    return days.select(
        "station",
        F.date_format("day", "yyyyMMdd").alias("req_date"),
        start_hh.alias("start_hh"),
    )


def label_new_rows(flat: DataFrame, obs: DataFrame) -> DataFrame:
    """Mark each flattened row 'stored', 'new' or 'late' against stored history.

    'stored': the (station, time) is already stored; 'new': the station has no
    history or the time lies past its mark; 'late': a gap at or before the mark.
    """
    keys = obs.select("station", "time").distinct().withColumn("_stored", F.lit(True))
    marks = obs.groupBy("station").agg(F.max("time").alias("_mark"))
    joined = flat.join(keys, ["station", "time"], "left").join(marks, "station", "left")
    status = (
        F.when(F.col("_stored"), F.lit("stored"))
        .when(F.col("_mark").isNull() | (F.col("time") > F.col("_mark")), F.lit("new"))
        .otherwise(F.lit("late"))
    )
    return joined.withColumn("status", status).drop("_stored", "_mark")


def clean_history(obs: DataFrame) -> DataFrame:
    """One canonical row per (station, time): the latest load wins.

    When several copies share the latest ``loaded_at``, each measure is the
    largest non-missing value among them.  NaN becomes NULL.  One aggregation
    does it: the maximum of ``struct(loaded_at, value)`` orders by load time
    first and treats NULL as smallest.
    """
    aggs = [
        F.count(F.lit(1)).alias("copies"),
        F.max("loaded_at").alias("loaded_at"),
    ]
    for c in FEATURES:
        aggs.append(F.max(F.struct(F.col("loaded_at"), missing_to_null(c).alias("v")))["v"].alias(c))
    out = obs.groupBy("station", "time").agg(*aggs)
    return out.select("station", "time", *FEATURES, "loaded_at", "copies")


def duplicate_conflicts(obs: DataFrame) -> DataFrame:
    """Station hours stored more than once, with the number of distinct value versions.

    Two aggregation levels: identical versions collapse map-side first, so a
    heavily repeated key only carries its distinct versions to the second level.
    """
    version = [missing_to_null(c).alias(c) for c in FEATURES]
    per_version = obs.select("station", "time", "loaded_at", *version).groupBy(
        "station", "time", *FEATURES
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_at").alias("lo"),
        F.max("loaded_at").alias("hi"),
    )
    per_key = per_version.groupBy("station", "time").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_loaded"),
        F.max("hi").alias("last_loaded"),
    )
    return per_key.where(F.col("copies") > 1)


def daily_summary(clean: DataFrame) -> DataFrame:
    """Daily statistics per station from cleaned hourly rows."""
    return clean.groupBy("station", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("tmp").alias("tmp_min"),
        F.max("tmp").alias("tmp_max"),
        F.avg("tmp").alias("tmp_mean"),
        F.sum("precip").alias("precip_total"),
        F.avg("rh").alias("rh_mean"),
        F.max("ws").alias("ws_max"),
    )
