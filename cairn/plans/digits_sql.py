"""Reference SQL (DuckDB dialect) for the digit image queries.

The neighbour queries are stated by brute force: every query against every
training image.
"""

from cairn.plans.requests_sql import DIGIT_REQUEST_PARSE_SQL, IMAGE_REASON, VALID_IMAGES

DIGIT_IMAGE_VALIDATE_SQL = f"""
SELECT image_id, any_value(path) AS path, reason IS NULL AS valid, reason, count(*) AS copies
FROM (SELECT *, {IMAGE_REASON} AS reason FROM digit_images) GROUP BY image_id, reason
"""

DIGIT_PIXEL_NORMALIZE_SQL = f"""
SELECT image_id, label, list_transform(pixels, lambda x: (x::DOUBLE / 255 - 0.1307) / 0.3081) AS normalized
FROM ({VALID_IMAGES})
"""

CLASS_MEAN_INTENSITY_SQL = f"""
SELECT exp_name, version, split, label, count(*) AS images,
       avg(list_sum(pixels)::DOUBLE / len(pixels)) AS mean_intensity
FROM ({VALID_IMAGES}) v JOIN dataset_versions c USING (path)
GROUP BY exp_name, version, split, label
"""

_COMPLETE = """
SELECT * FROM dataset_versions WHERE exp_name = 'digits' AND version = 3
  AND (SELECT count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'valid') > 0
       FROM dataset_versions WHERE exp_name = 'digits' AND version = 3)
"""

DATASET_VERSION_LOAD_SQL = f"""
SELECT i.image_id, i.path, i.label, i.pixels, c.exp_name, c.version, c.split
FROM digit_images i JOIN ({_COMPLETE}) c USING (path)
"""

_TRAIN = f"SELECT v.* FROM ({VALID_IMAGES}) v JOIN ({_COMPLETE}) c USING (path) WHERE c.split = 'train'"
_VALID_SPLIT = f"SELECT v.* FROM ({VALID_IMAGES}) v JOIN ({_COMPLETE}) c USING (path) WHERE c.split = 'valid'"

DIGIT_KNN_ACCURACY_SQL = f"""
WITH tr AS ({_TRAIN}), va AS ({_VALID_SPLIT}),
d AS (
  SELECT va.image_id AS qid, va.label AS truth, tr.image_id AS cid, tr.label,
         list_distance(va.pixels::DOUBLE[], tr.pixels::DOUBLE[]) AS dist
  FROM va, tr
),
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dist, cid) AS rank FROM d QUALIFY rank <= 3),
votes AS (SELECT qid, truth, label, count(*) AS n, min(rank) AS first FROM r GROUP BY ALL),
pred AS (
  SELECT qid, any_value(truth) AS truth, arg_max(label, n * 100 - first) AS prediction FROM votes GROUP BY qid
)
SELECT truth AS label, count(*) AS images, count(*) FILTER (WHERE prediction = truth) AS correct,
       100.0 * count(*) FILTER (WHERE prediction = truth) / count(*) AS acc_percentage
FROM pred GROUP BY truth
"""

DIGIT_EXEMPLAR_LOOKUP_SQL = f"""
WITH tr AS ({_TRAIN}),
q AS (SELECT request_id, pixels FROM ({DIGIT_REQUEST_PARSE_SQL}) WHERE error IS NULL),
d AS (
  SELECT q.request_id, tr.image_id, tr.label, tr.pixels,
         list_distance(q.pixels::DOUBLE[], tr.pixels::DOUBLE[]) AS distance
  FROM q, tr
),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, image_id) AS rank FROM d QUALIFY rank <= 3)
SELECT request_id, rank::INT AS rank, image_id, label, distance, pixels,
       min(image_id) OVER (PARTITION BY request_id) AS vote_image_id
FROM r
"""

DIGIT_SPLIT_LEAKAGE_SQL = f"""
WITH i AS MATERIALIZED (SELECT v.image_id, v.label, v.pixels, c.exp_name, c.version, c.split FROM ({VALID_IMAGES}) v JOIN dataset_versions c USING (path)),
p AS (
  SELECT DISTINCT a.exp_name, a.version AS valid_version, b.version AS train_version
  FROM dataset_versions a JOIN dataset_versions b ON a.exp_name = b.exp_name AND a.split = 'valid' AND b.split = 'train'
),
h AS (
  SELECT p.*, v.image_id, count(t.image_id) AS twins, count(t.image_id) FILTER (t.label <> v.label) AS others
  FROM p JOIN i v ON v.exp_name = p.exp_name AND v.version = p.valid_version AND v.split = 'valid'
  LEFT JOIN i t ON t.exp_name = p.exp_name AND t.version = p.train_version AND t.split = 'train' AND t.pixels = v.pixels
  GROUP BY ALL
)
SELECT p.*, count(h.image_id) AS images, count(*) FILTER (twins > 0) AS leaked, count(*) FILTER (others > 0) AS relabelled
FROM p LEFT JOIN h USING (exp_name, valid_version, train_version) GROUP BY ALL
"""
