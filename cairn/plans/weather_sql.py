"""Reference SQL (DuckDB dialect) for the weather queries.

Each constant states, over the raw tables registered as views under their own
names, what the query of the same name in :mod:`cairn.plans.weather` returns.
Tests run both and compare.
"""

# Usable pages with their item array; invalid JSON never reaches the extractors.
GOOD_PAGES = """
SELECT * FROM (
  SELECT page_id, poll_id, station, req_date, fetched_at,
         j -> '$.response.body.items.item' AS items,
         coalesce(http_status = 200
                  AND json_extract_string(j, '$.response.header.resultCode') = '00'
                  AND json_type(j, '$.response.body.items.item') = 'ARRAY', false) AS good
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM weather_pages)
)
"""

WEATHER_FETCH_STATUS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (page_id) * FROM ({GOOD_PAGES}))
SELECT poll_id, station,
       count(*) AS pages,
       count(*) FILTER (WHERE good) AS good_pages,
       coalesce(sum(CASE WHEN good THEN json_array_length(items) ELSE 0 END), 0)::BIGINT AS items,
       min(req_date) FILTER (WHERE NOT good) AS first_bad_date,
       max(req_date) FILTER (WHERE good) AS last_good_date
FROM p GROUP BY poll_id, station
"""


def _value(field: str, blank_zero: bool = False) -> str:
    raw = f"json_extract_string(item, '$.{field}')"
    blank = "0.0" if blank_zero else "NULL"
    return (
        f"CASE WHEN {raw} IS NULL THEN NULL WHEN trim({raw}) = '' THEN {blank} "
        f"ELSE TRY_CAST(trim({raw}) AS DOUBLE) END"
    )


def _bad(field: str) -> str:
    raw = f"json_extract_string(item, '$.{field}')"
    return f"({raw} IS NOT NULL AND trim({raw}) <> '' AND TRY_CAST(trim({raw}) AS DOUBLE) IS NULL)::INT"


_FIELDS = [("ta", "tmp"), ("rn", "precip"), ("wd", "wd"), ("ws", "ws"), ("pa", "p"), ("ps", "mslp"), ("hm", "rh")]

FLATTEN = f"""
SELECT station, time, tmp, precip, wd, ws, p, mslp, rh, malformed, page_id FROM (
  SELECT *, row_number() OVER (PARTITION BY station, time ORDER BY fetched_at DESC, page_id DESC, pos) AS rn
  FROM (
    SELECT station, page_id, fetched_at, pos,
           CASE WHEN regexp_matches(json_extract_string(item, '$.tm'), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}$')
                THEN try_strptime(json_extract_string(item, '$.tm'), '%Y-%m-%d %H:%M') END AS time,
           {", ".join(f"{_value(f, f == 'rn')} AS {c}" for f, c in _FIELDS)},
           ({" + ".join(_bad(f) for f, _ in _FIELDS)})::INT AS malformed
    FROM (
      SELECT station, page_id, fetched_at, pos, items -> ('$[' || pos || ']') AS item
      FROM (SELECT *, unnest(range(json_array_length(items)::BIGINT)) AS pos FROM ({GOOD_PAGES}) WHERE good)
    )
  ) WHERE time IS NOT NULL
) WHERE rn = 1
"""

WEATHER_PAGES_FLATTEN_SQL = FLATTEN

WEATHER_HIGH_WATER_MARK_SQL = """
SELECT station, min(time) AS first_time, max(time) AS newest_time,
       count(*) AS stored_rows, count(DISTINCT time) AS hours
FROM weather_obs GROUP BY station
"""

WEATHER_BACKFILL_PLAN_SQL = """
WITH m AS (
  SELECT station, max(time) + INTERVAL 1 HOUR AS s,
         (CAST(TIMESTAMP '2025-01-08 06:00:00' AS DATE) - 1)::TIMESTAMP + INTERVAL 23 HOUR AS e
  FROM weather_obs GROUP BY station
), d AS (
  SELECT station, s, unnest(generate_series(s::DATE, e::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM m WHERE s <= e
)
SELECT station, strftime(day, '%Y%m%d') AS req_date,
       CASE WHEN day = s::DATE THEN lpad(hour(s)::VARCHAR, 2, '0') ELSE '00' END AS start_hh
FROM d
"""

NEW_ROWS = f"""
SELECT f.*,
       CASE WHEN k.station IS NOT NULL THEN 'stored'
            WHEN m.mark IS NULL OR f.time > m.mark THEN 'new'
            ELSE 'late' END AS status
FROM ({FLATTEN}) f
LEFT JOIN (SELECT DISTINCT station, time FROM weather_obs) k ON k.station = f.station AND k.time = f.time
LEFT JOIN (SELECT station, max(time) AS mark FROM weather_obs GROUP BY station) m ON m.station = f.station
"""

WEATHER_NEW_ROWS_SQL = NEW_ROWS

_NAN_FREE = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ["tmp", "precip", "wd", "ws", "p", "mslp", "rh"]
)

CLEAN = f"""
WITH o AS (SELECT station, time, loaded_at, {_NAN_FREE} FROM weather_obs),
m AS (SELECT station, time, count(*) AS copies, max(loaded_at) AS loaded_at FROM o GROUP BY station, time)
SELECT m.station, m.time,
       max(o.tmp) AS tmp, max(o.precip) AS precip, max(o.wd) AS wd, max(o.ws) AS ws,
       max(o.p) AS p, max(o.mslp) AS mslp, max(o.rh) AS rh,
       m.loaded_at, m.copies
FROM m JOIN o ON o.station = m.station AND o.time = m.time AND o.loaded_at = m.loaded_at
GROUP BY m.station, m.time, m.loaded_at, m.copies
"""

WEATHER_HISTORY_CLEAN_SQL = CLEAN

WEATHER_DUPLICATE_CONFLICTS_SQL = f"""
WITH o AS (SELECT station, time, loaded_at, {_NAN_FREE} FROM weather_obs),
v AS (SELECT station, time, tmp, precip, wd, ws, p, mslp, rh, count(*) AS n,
             min(loaded_at) AS lo, max(loaded_at) AS hi
      FROM o GROUP BY ALL)
SELECT station, time, sum(n)::BIGINT AS copies, count(*) AS versions,
       min(lo) AS first_loaded, max(hi) AS last_loaded
FROM v GROUP BY station, time HAVING sum(n) > 1
"""

STATION_DAILY_SUMMARY_SQL = f"""
SELECT station, time::DATE AS day, count(*) AS hours,
       min(tmp) AS tmp_min, max(tmp) AS tmp_max, avg(tmp) AS tmp_mean,
       sum(precip) AS precip_total, avg(rh) AS rh_mean, max(ws) AS ws_max
FROM ({CLEAN}) GROUP BY station, time::DATE
"""

_LONG_OBS = """
SELECT station, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
FROM ((SELECT station, tmp, precip, wd, ws, p, mslp, rh FROM weather_obs) UNPIVOT INCLUDE NULLS (value FOR feature IN (tmp, precip, wd, ws, p, mslp, rh)))
"""

WEATHER_PROFILE_SQL = f"""
WITH l AS ({_LONG_OBS}),
r AS (SELECT *, row_number() OVER (PARTITION BY station, feature ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY station, feature) AS n
      FROM l WHERE v IS NOT NULL),
med AS (SELECT station, feature, min(v) FILTER (WHERE 2 * rn >= n) AS median FROM r GROUP BY station, feature)
SELECT l.station, l.feature, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
       CASE WHEN count(v) > 0 THEN count(*) FILTER (WHERE v = 0.0) END AS zeros,
       avg(v) AS mean, stddev_pop(v) AS stddev, min(v) AS min, any_value(med.median) AS median, max(v) AS max,
       CASE WHEN count(v) > 0 THEN count(DISTINCT v) END AS "distinct"
FROM l LEFT JOIN med USING (station, feature)
GROUP BY l.station, l.feature
"""

_BASELINE_CLEAN = f"""
SELECT c.* FROM ({CLEAN}) c
JOIN (SELECT station, max(time) AS mark FROM weather_obs GROUP BY station) m USING (station)
WHERE c.time < m.mark
"""

CONSTRAINTS = f"""
SELECT station, feature, 'double' AS type, count(*) FILTER (WHERE value IS NULL) = 0 AS required,
       min(value) AS min, max(value) AS max
FROM ((SELECT station, tmp, precip, wd, ws, p, mslp, rh FROM ({_BASELINE_CLEAN})) UNPIVOT INCLUDE NULLS (value FOR feature IN (tmp, precip, wd, ws, p, mslp, rh)))
GROUP BY station, feature
"""

WEATHER_CONSTRAINT_INFER_SQL = CONSTRAINTS

_BATCH = f"SELECT * FROM ({NEW_ROWS}) WHERE status = 'new'"

WEATHER_CONSTRAINT_CHECK_SQL = f"""
WITH b AS ({_BATCH}),
c AS ({CONSTRAINTS}),
known AS (SELECT DISTINCT station FROM c),
l AS (
  SELECT station, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM ((SELECT station, tmp, precip, wd, ws, p, mslp, rh FROM b WHERE station IN (SELECT station FROM known)) UNPIVOT INCLUDE NULLS (value FOR feature IN (tmp, precip, wd, ws, p, mslp, rh)))
),
a AS (
  SELECT l.station, l.feature,
         CASE WHEN l.v IS NULL AND c.required THEN 'unexpected_null'
              WHEN l.v < c.min THEN 'below_min'
              WHEN l.v > c.max THEN 'above_max' END AS anomaly
  FROM l JOIN c USING (station, feature)
)
SELECT station, feature, anomaly, count(*) AS rows FROM a WHERE anomaly IS NOT NULL GROUP BY ALL
UNION ALL
SELECT station, '*' AS feature, 'no_baseline' AS anomaly, count(*) AS rows
FROM b WHERE station NOT IN (SELECT station FROM known) GROUP BY station
"""

WEATHER_DRIFT_GATE_SQL = f"""
WITH b AS ({_BATCH}),
bl AS (
  SELECT o.station, feature, day, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM ((
          SELECT o.station, o.time::DATE AS day, tmp, precip, wd, ws, p, mslp, rh FROM weather_obs o
          JOIN (SELECT station, max(time) AS mark FROM weather_obs GROUP BY station) m USING (station)
          WHERE o.time < m.mark) UNPIVOT INCLUDE NULLS (value FOR feature IN (tmp, precip, wd, ws, p, mslp, rh))) o
),
bt AS (
  SELECT station, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM ((SELECT station, tmp, precip, wd, ws, p, mslp, rh FROM b) UNPIVOT INCLUDE NULLS (value FOR feature IN (tmp, precip, wd, ws, p, mslp, rh)))
),
r AS (SELECT station, feature, min(v) AS lo, max(v) AS hi, count(v) AS n FROM bl GROUP BY ALL),
btn AS (SELECT station, feature, count(v) AS n FROM bt GROUP BY ALL),
binned_b AS (
  SELECT bl.station, bl.feature,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(greatest(floor(10 * (bl.v - r.lo) / (r.hi - r.lo)), 0), 9) END AS bin,
         count(*)::DOUBLE / any_value(r.n) AS share
  FROM bl JOIN r USING (station, feature) WHERE bl.v IS NOT NULL GROUP BY ALL
),
binned_t AS (
  SELECT bt.station, bt.feature,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(greatest(floor(10 * (bt.v - r.lo) / (r.hi - r.lo)), 0), 9) END AS bin,
         count(*)::DOUBLE / any_value(btn.n) AS share
  FROM bt JOIN r USING (station, feature) JOIN btn USING (station, feature) WHERE bt.v IS NOT NULL GROUP BY ALL
),
d AS (
  SELECT coalesce(x.station, y.station) AS station, coalesce(x.feature, y.feature) AS feature,
         max(abs(coalesce(x.share, 0) - coalesce(y.share, 0))) AS distance
  FROM binned_b x FULL OUTER JOIN binned_t y ON x.station = y.station AND x.feature = y.feature AND x.bin = y.bin
  GROUP BY ALL
),
days AS (
  SELECT bl.station, bl.feature, bl.day, count(v) AS n, any_value(e.first_day) AS first_day, any_value(e.last_day) AS last_day
  FROM bl JOIN (SELECT station, min(day) AS first_day, max(day) AS last_day FROM bl GROUP BY station) e USING (station)
  GROUP BY ALL
),
binned_d AS (
  SELECT bl.station, bl.feature, bl.day,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(greatest(floor(10 * (bl.v - r.lo) / (r.hi - r.lo)), 0), 9) END AS bin,
         count(*)::DOUBLE AS c
  FROM bl JOIN r USING (station, feature) WHERE bl.v IS NOT NULL GROUP BY ALL
),
u AS (
  SELECT x.station, x.feature, max(abs(x.share - coalesce(z.c, 0) / y.n)) AS usual
  FROM binned_b x JOIN days y ON x.station = y.station AND x.feature = y.feature AND y.n > 0
                             AND y.day > y.first_day AND y.day < y.last_day
  LEFT JOIN binned_d z ON z.station = y.station AND z.feature = y.feature AND z.day = y.day AND z.bin = x.bin
  GROUP BY ALL
),
rows AS (
  SELECT s.station, f.feature FROM (SELECT DISTINCT station FROM b) s
  CROSS JOIN (VALUES ('tmp'), ('precip'), ('wd'), ('ws'), ('p'), ('mslp'), ('rh')) f(feature)
),
res AS (
  SELECT rows.station, rows.feature, coalesce(r.n, 0) AS baseline_n, coalesce(btn.n, 0) AS batch_n,
         CASE WHEN coalesce(r.n, 0) > 0 AND coalesce(btn.n, 0) > 0 THEN d.distance END AS distance,
         coalesce(u.usual, 0) AS usual
  FROM rows LEFT JOIN r USING (station, feature) LEFT JOIN btn USING (station, feature)
  LEFT JOIN d USING (station, feature) LEFT JOIN u USING (station, feature)
)
SELECT res.*, coalesce(bool_or(distance > usual + 0.01) OVER (PARTITION BY station), false) AS rejected FROM res
"""

WEATHER_STATION_GAPS_SQL = """
WITH h AS (SELECT DISTINCT station, date_trunc('hour', time) AS hour FROM weather_obs),
n AS (SELECT station, hour, lead(hour) OVER (PARTITION BY station ORDER BY hour) AS later FROM h)
SELECT station, hour + INTERVAL 1 HOUR AS gap_start, later - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour, later) - 1 AS hours
FROM n WHERE later > hour + INTERVAL 1 HOUR
"""

FILL = f"""
WITH c AS ({CLEAN}),
b AS (SELECT station, min(time) AS f, max(time) AS l FROM c GROUP BY station),
g AS (SELECT station, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS time FROM b),
j AS (SELECT g.station, g.time, c.tmp, c.precip, c.wd, c.ws, c.p, c.mslp, c.rh, c.station IS NOT NULL AS present
      FROM g LEFT JOIN c ON c.station = g.station AND c.time = g.time)
SELECT station, time,
       last_value(tmp IGNORE NULLS) OVER w AS tmp, last_value(precip IGNORE NULLS) OVER w AS precip,
       last_value(wd IGNORE NULLS) OVER w AS wd, last_value(ws IGNORE NULLS) OVER w AS ws,
       last_value(p IGNORE NULLS) OVER w AS p, last_value(mslp IGNORE NULLS) OVER w AS mslp,
       last_value(rh IGNORE NULLS) OVER w AS rh, present
FROM j WINDOW w AS (PARTITION BY station ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WEATHER_HOURLY_FILL_SQL = FILL

WINDOWS = f"""
SELECT station, start_time, vals[1:72] AS features, vals[73:96] AS label FROM (
  SELECT station, time AS start_time,
         row_number() OVER (PARTITION BY station ORDER BY time) - 1 AS pos,
         count(*) OVER (PARTITION BY station) AS n,
         list(tmp) OVER (PARTITION BY station ORDER BY time ROWS BETWEEN CURRENT ROW AND 95 FOLLOWING) AS vals
  FROM ({FILL})
) WHERE pos < n - 96 AND len(list_filter(vals, lambda x: x IS NULL)) = 0
"""

FORECAST_WINDOWS_SQL = WINDOWS

FORECAST_WINDOWS_ONE_STEP_SQL = f"""
SELECT station, start_time, vals[1:72] AS features, vals[73] AS label FROM (
  SELECT station, time AS start_time,
         row_number() OVER (PARTITION BY station ORDER BY time) - 1 AS pos,
         count(*) OVER (PARTITION BY station) AS n,
         list(tmp) OVER (PARTITION BY station ORDER BY time ROWS BETWEEN CURRENT ROW AND 72 FOLLOWING) AS vals
  FROM ({FILL})
) WHERE pos < n - 72 AND len(list_filter(vals, lambda x: x IS NULL)) = 0
"""

SPLIT = f"""
SELECT station, start_time, features, label,
       CASE WHEN idx < round_even((n * 0.6)::DOUBLE, 0) THEN 'train'
            WHEN idx < round_even((n * 0.8999999999999999)::DOUBLE, 0) THEN 'valid'
            ELSE 'test' END AS split
FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY start_time) - 1 AS idx,
         count(*) OVER (PARTITION BY station) AS n
  FROM ({WINDOWS})
)
"""

FORECAST_SPLIT_SQL = f"SELECT station, start_time, split FROM ({SPLIT})"

PERSISTENCE_FORECAST_MAE_SQL = f"""
WITH t AS (SELECT * FROM ({SPLIT}) WHERE split = 'test'),
e AS (SELECT station, unnest(label) AS y, unnest(features[49:72]) AS yhat FROM t)
SELECT station, (SELECT count(*) FROM t WHERE t.station = e.station) AS test_windows,
       avg(abs(y - yhat)) AS mae, avg((y - yhat) * (y - yhat)) AS mse, sqrt(avg((y - yhat) * (y - yhat))) AS rmse
FROM e GROUP BY station
"""

_MEASURES = ["tmp", "precip", "wd", "ws", "p", "mslp", "rh"]

WEATHER_HISTORY_REPAIR_SQL = f"""
WITH f AS MATERIALIZED (
  SELECT n.*, g.fetched_at FROM ({NEW_ROWS}) n JOIN (SELECT DISTINCT page_id, fetched_at FROM weather_pages) g USING (page_id)
),
i AS (SELECT station, time, 'insert' AS action, {", ".join(_MEASURES)} FROM f WHERE status = 'late'),
u AS (
  SELECT f.station, f.time, 'update' AS action, {", ".join(f"coalesce(f.{c}, c.{c}) AS {c}" for c in _MEASURES)}
  FROM f JOIN ({CLEAN}) c ON c.station = f.station AND c.time = f.time
  WHERE f.fetched_at > c.loaded_at AND ({" OR ".join(f"(f.{c} IS NOT NULL AND f.{c} IS DISTINCT FROM c.{c})" for c in _MEASURES)})
),
m AS (SELECT station, unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AS time FROM ({WEATHER_STATION_GAPS_SQL}))
SELECT * FROM i UNION ALL SELECT * FROM u
UNION ALL SELECT station, time, 'request', {", ".join("NULL" for _ in _MEASURES)} FROM m
          WHERE NOT EXISTS (FROM i WHERE i.station = m.station AND date_trunc('hour', i.time) = m.time)
"""

FORECAST_RUN_HISTORY_SQL = f"""
WITH r AS (SELECT run_id, experiment, started_at FROM runs WHERE map_contains(params, 'horizon')),
o AS (SELECT DISTINCT station, time, loaded_at, CASE WHEN isnan(tmp) THEN NULL ELSE tmp END AS tmp FROM weather_obs),
l AS (SELECT station, time, loaded_at, max(tmp) AS tmp FROM o GROUP BY ALL),
s AS (
  SELECT r.run_id, l.station, l.time, arg_max(struct_pack(v := l.tmp), l.loaded_at).v AS tmp
  FROM (SELECT DISTINCT ON (started_at) * FROM r) r JOIN l ON l.loaded_at <= r.started_at GROUP BY ALL
),
a AS (
  SELECT d.started_at, count(DISTINCT s.station) AS stations, count(*) AS hours, max(s.time) AS newest,
         count(*) FILTER (s.tmp IS DISTINCT FROM c.tmp) AS changed
  FROM s JOIN r d USING (run_id) JOIN ({CLEAN}) c ON c.station = s.station AND c.time = s.time GROUP BY ALL
)
SELECT r.*, coalesce(stations, 0) AS stations, coalesce(hours, 0) AS hours, newest, coalesce(changed, 0) AS changed
FROM r LEFT JOIN a USING (started_at)
"""
