"""Reference SQL (DuckDB dialect) for the request validation queries."""

from cairn.plans.insurance_sql import INSURANCE_CLEAN_SQL, INSURANCE_LABEL_ENCODING_SQL
from cairn.plans.runs_sql import CHAMPION_RESOLUTION_SQL
from cairn.plans.weather_sql import WEATHER_HISTORY_CLEAN_SQL

IMAGE_REASON = """
CASE WHEN label IS NULL THEN 'missing_label'
     WHEN label < 0 OR label > 9 THEN 'bad_label'
     WHEN len(pixels) <> 784 THEN 'wrong_length'
     WHEN len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) > 0 THEN 'pixel_out_of_range'
END
"""

VALID_IMAGES = f"SELECT DISTINCT ON (image_id) * FROM digit_images WHERE ({IMAGE_REASON}) IS NULL"

_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

_DEDUP = """
SELECT DISTINCT ON (request_id) request_id, endpoint, received_at, payload,
       CASE WHEN json_valid(payload) THEN payload::JSON END AS j
FROM score_requests
"""


def _insurance() -> str:
    parts = []
    for f in ["age", "sex", "bmi", "children", "smoker", "region"]:
        kind = f"json_type(j, '$.{f}')"
        parts.append(f"WHEN {kind} IS NULL OR {kind} = 'NULL' THEN 'missing:{f}'")
        frac = "" if f == "bmi" else f" OR (j->>'$.{f}')::DOUBLE <> floor((j->>'$.{f}')::DOUBLE)"
        parts.append(f"WHEN {kind} NOT IN {_NUMBER}{frac} THEN 'bad_type:{f}'")
    return "CASE " + " ".join(parts) + " END"


_TEMPERATURE = f"""
CASE WHEN coalesce(json_type(j, '$.time_series') <> 'ARRAY', true) THEN 'missing:time_series'
     WHEN json_array_length(j, '$.time_series') <> 72 THEN 'wrong_length'
     WHEN len(list_filter(json_extract(j, '$.time_series[*]'),
                          lambda x: coalesce(json_type(x) NOT IN {_NUMBER}, true))) > 0 THEN 'bad_value'
END
"""

_PIXELS = r"""
SELECT *, CASE WHEN inner_text = '' THEN []::VARCHAR[] ELSE string_split(inner_text, ',') END AS tokens
FROM (
  SELECT *, regexp_replace(t, '[\[\]]', '', 'g') AS inner_text,
         coalesce(regexp_matches(t, '^\[(-?\d+(,-?\d+)*)?\]$')
                  OR regexp_matches(t, '^\[(\[(-?\d+(,-?\d+)*)?\](,\[(-?\d+(,-?\d+)*)?\])*)?\]$'), false) AS literal
  FROM (
    SELECT *, regexp_replace(j->>'$.mnist_num', '\s', '', 'g') AS t,
           coalesce(json_type(j) = 'OBJECT', false) AS obj,
           json_type(j, '$.mnist_num') AS kind
    FROM (DEDUP)
  )
)
""".replace("DEDUP", _DEDUP)

_DIGITS = f"""
SELECT request_id, endpoint, received_at, obj, vals,
       CASE WHEN NOT obj THEN 'invalid_json'
            WHEN coalesce(kind <> 'VARCHAR', true) THEN 'missing_field'
            WHEN NOT literal THEN 'bad_literal'
            WHEN len(vals) <> 784 THEN 'wrong_length'
            WHEN len(list_filter(vals, lambda x: x IS NULL OR x < 0 OR x > 255)) > 0 THEN 'out_of_range'
       END AS error
FROM (SELECT *, list_transform(tokens, lambda x: TRY_CAST(x AS BIGINT)) AS vals FROM ({_PIXELS}))
"""

DIGIT_REQUEST_PARSE_SQL = f"""
SELECT request_id, CASE WHEN error IS NULL THEN list_transform(vals, lambda x: x::SMALLINT) END AS pixels, error
FROM ({_DIGITS}) WHERE endpoint = 'digits'
"""

REQUEST_VALIDATION_SQL = f"""
WITH r AS ({_DEDUP}),
d AS (SELECT request_id, error AS digit_error FROM ({_DIGITS}))
SELECT request_id, endpoint, received_at, error IS NULL AS valid, error FROM (
  SELECT r.request_id, endpoint, received_at,
         CASE WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'invalid_json'
              WHEN endpoint = 'insurance' THEN {_insurance()}
              WHEN endpoint = 'temperature' THEN {_TEMPERATURE}
              WHEN endpoint = 'digits' THEN d.digit_error
              ELSE 'unknown_endpoint' END AS error
  FROM r LEFT JOIN d USING (request_id)
)
"""

REQUEST_ERROR_SUMMARY_SQL = f"""
SELECT endpoint, received_at::DATE AS day, coalesce(error, 'ok') AS outcome, count(*) AS requests
FROM ({REQUEST_VALIDATION_SQL}) GROUP BY ALL
"""

REQUEST_LATENCY_BY_MODEL_SQL = f"""
WITH v AS ({REQUEST_VALIDATION_SQL}), c AS ({CHAMPION_RESOLUTION_SQL}),
t AS (
  SELECT v.request_id, min(epoch_us(a.answered_at) - epoch_us(v.received_at)) / 1000 AS latency
  FROM v JOIN score_responses a ON a.request_id = v.request_id AND a.answered_at >= v.received_at GROUP BY ALL
),
o AS (
  SELECT c.model_name, v.received_at::DATE AS day, coalesce(v.error, c.error) AS error, t.latency
  FROM v JOIN c USING (request_id) LEFT JOIN t USING (request_id)
)
SELECT model_name, day, count(*) AS requests, count(*) FILTER (error IS NULL) AS scored,
       count(*) FILTER (error <> 'unknown_model') AS rejected, count(*) FILTER (error = 'unknown_model') AS unknown_model,
       count(*) FILTER (error <> 'unknown_model') / count(*) AS rejected_rate,
       count(*) FILTER (error = 'unknown_model') / count(*) AS unknown_model_rate,
       count(latency) AS answered, avg(latency) AS mean_latency_ms,
       quantile_disc(latency, 0.95) AS p95_latency_ms
FROM o GROUP BY model_name, day
"""

MODEL_CACHE_PLAN_SQL = f"""
WITH q AS (
  SELECT c.model_name, v.request_id, v.received_at
  FROM ({REQUEST_VALIDATION_SQL}) v JOIN ({CHAMPION_RESOLUTION_SQL}) c USING (request_id)
  WHERE v.error IS NULL AND c.error IS NULL
),
g AS (
  SELECT model_name, h, (epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY model_name, h ORDER BY received_at, request_id)) / 1e6 AS gap
  FROM q, (SELECT unnest([5, 30, 600]) AS h)
)
SELECT model_name, h AS hold_seconds, count(*) AS requests, count(*) FILTER (gap IS NULL OR gap > h) AS loads,
       sum(CASE WHEN gap < h THEN gap ELSE h END)::DOUBLE AS loaded_seconds
FROM g GROUP BY model_name, h
"""

_FIELDS = ["age", "sex", "bmi", "children", "smoker", "region"]

_SENT = f"""
WITH r AS (SELECT d.* FROM ({_DEDUP}) d JOIN ({REQUEST_VALIDATION_SQL}) v USING (request_id) WHERE v.valid)
SELECT endpoint, feature, date_trunc('month', received_at)::DATE AS month, value FROM (
  {" UNION ALL ".join(f"SELECT endpoint, received_at, '{f}' AS feature, (j->>'$.{f}')::DOUBLE AS value FROM r WHERE endpoint = 'insurance'" for f in _FIELDS)}
  UNION ALL SELECT endpoint, received_at, 'tmp', unnest((j->'$.time_series')::DOUBLE[]) FROM r WHERE endpoint = 'temperature'
  UNION ALL SELECT endpoint, received_at, 'intensity', list_avg(p.pixels) FROM r JOIN ({DIGIT_REQUEST_PARSE_SQL}) p USING (request_id)
)
"""

_TRAINED = f"""
SELECT 'insurance' AS endpoint, feature, value::DOUBLE AS value FROM (
  {" UNION ALL ".join(f"SELECT '{f}' AS feature, {f}::DOUBLE AS value FROM ({INSURANCE_CLEAN_SQL})" for f in ["age", "bmi", "children"])}
  UNION ALL {" UNION ALL ".join(f"SELECT '{f}', e.code FROM ({INSURANCE_CLEAN_SQL}) c JOIN ({INSURANCE_LABEL_ENCODING_SQL}) e ON e.column_name = '{f}' AND e.value = c.{f}" for f in ["sex", "smoker", "region"])}
)
UNION ALL SELECT 'temperature', 'tmp', tmp FROM ({WEATHER_HISTORY_CLEAN_SQL}) WHERE tmp IS NOT NULL
UNION ALL SELECT 'digits', 'intensity', list_avg(pixels) FROM ({VALID_IMAGES}) JOIN dataset_versions USING (path)
          WHERE exp_name = 'digits' AND version = 3 AND split = 'train'
"""

SERVING_SKEW_SQL = f"""
WITH s AS MATERIALIZED ({_SENT}), t AS MATERIALIZED ({_TRAINED}),
r AS (SELECT endpoint, feature, min(value) AS lo, max(value) AS hi, count(*) AS train_n FROM t GROUP BY ALL),
b AS (
  SELECT x.*, r.lo, r.hi, CASE WHEN feature IN ('sex', 'smoker', 'region') THEN x.value WHEN hi = lo THEN 0
                               ELSE least(greatest(floor(10 * (x.value - lo) / (hi - lo)), 0), 9) END AS bin
  FROM (SELECT *, NULL::DATE AS month, true AS trained FROM t UNION ALL SELECT endpoint, feature, value, month, false FROM s) x
  LEFT JOIN r USING (endpoint, feature)
),
m AS (SELECT endpoint, feature, month, count(*) AS request_n, count(*) FILTER (value < lo OR value > hi) AS beyond FROM b WHERE NOT trained GROUP BY ALL),
c AS (SELECT endpoint, feature, month, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (
  SELECT m.endpoint, m.feature, m.month,
         abs(coalesce(y.n, 0) / m.request_n - coalesce(x.n, 0) / r.train_n) AS gap
  FROM m JOIN r USING (endpoint, feature)
  JOIN (SELECT DISTINCT endpoint, feature, bin FROM c) k USING (endpoint, feature)
  LEFT JOIN c x ON x.endpoint = m.endpoint AND x.feature = m.feature AND x.month IS NULL AND x.bin = k.bin
  LEFT JOIN c y ON y.endpoint = m.endpoint AND y.feature = m.feature AND y.month = m.month AND y.bin = k.bin
)
SELECT m.endpoint, m.feature, m.month, coalesce(r.train_n, 0) AS train_n, m.request_n,
       (SELECT max(gap) FROM g WHERE g.endpoint = m.endpoint AND g.feature = m.feature AND g.month = m.month) AS distance,
       CASE WHEN r.train_n IS NOT NULL THEN m.beyond END AS outside
FROM m LEFT JOIN r USING (endpoint, feature)
"""
