"""Reference SQL (DuckDB dialect) for the insurance feature queries."""

CLEAN = """
SELECT DISTINCT ON (policy_id) policy_id, age, sex, bmi, children, smoker, region, charges FROM (
  SELECT policy_id, age, lower(trim(sex)) AS sex, bmi, children, lower(trim(smoker)) AS smoker,
         lower(trim(region)) AS region, charges
  FROM insurance
) WHERE age IS NOT NULL AND sex IS NOT NULL AND bmi IS NOT NULL AND children IS NOT NULL
    AND smoker IS NOT NULL AND region IS NOT NULL AND charges IS NOT NULL
    AND sex IN ('male', 'female') AND smoker IN ('yes', 'no') AND region <> ''
"""

INSURANCE_CLEAN_SQL = CLEAN

INSURANCE_LABEL_ENCODING_SQL = f"""
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code FROM (
  SELECT DISTINCT 'sex' AS column_name, sex AS value FROM ({CLEAN})
  UNION SELECT DISTINCT 'smoker', smoker FROM ({CLEAN})
  UNION SELECT DISTINCT 'region', region FROM ({CLEAN})
)
"""

INSURANCE_STANDARD_SCALING_SQL = f"""
WITH c AS ({CLEAN}),
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(bmi) mb, stddev_pop(bmi) sb,
             avg(children) mc, stddev_pop(children) sc FROM c)
SELECT policy_id,
       CASE WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END AS age_z,
       CASE WHEN sb = 0 THEN 0.0 ELSE (bmi - mb) / sb END AS bmi_z,
       CASE WHEN sc = 0 THEN 0.0 ELSE (children - mc) / sc END AS children_z
FROM c, s
"""

_HASH = "('0x' || substr(md5('42:' || policy_id::VARCHAR), 1, 8))::BIGINT"

SPLIT = f"""
SELECT *, CASE WHEN {_HASH} / 4294967296.0 < 0.2 THEN 'valid' ELSE 'train' END AS split FROM ({CLEAN})
"""

INSURANCE_HOLDOUT_SPLIT_SQL = f"SELECT policy_id, split FROM ({SPLIT})"

FOLDS = f"SELECT *, ({_HASH} % 5)::INT AS fold FROM ({CLEAN})"

INSURANCE_KFOLD_ASSIGN_SQL = f"SELECT policy_id, fold FROM ({FOLDS})"

INSURANCE_FOLD_TRANSFORM_SQL = f"""
WITH c AS ({FOLDS}),
f AS (SELECT unnest(range(5))::INT AS f),
r AS (SELECT f.f, c.*, CASE WHEN c.fold = f.f THEN 'valid' ELSE 'train' END AS role FROM c, f),
st AS (
  SELECT f.f, avg(age) ma, stddev_pop(age) sa, avg(bmi) mb, stddev_pop(bmi) sb, avg(children) mc, stddev_pop(children) sc
  FROM c, f WHERE c.fold <> f.f GROUP BY f.f
),
v AS (
  SELECT f, col, value, (row_number() OVER (PARTITION BY f, col ORDER BY value) - 1)::INT AS code FROM (
    SELECT DISTINCT f.f, 'sex' AS col, sex AS value FROM c, f WHERE c.fold <> f.f
    UNION SELECT DISTINCT f.f, 'smoker', smoker FROM c, f WHERE c.fold <> f.f
    UNION SELECT DISTINCT f.f, 'region', region FROM c, f WHERE c.fold <> f.f
  )
)
SELECT r.f AS fold, r.policy_id, r.role,
       CASE WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END AS age_z,
       vs.code AS sex_code,
       CASE WHEN sb = 0 THEN 0.0 ELSE (bmi - mb) / sb END AS bmi_z,
       CASE WHEN sc = 0 THEN 0.0 ELSE (children - mc) / sc END AS children_z,
       vk.code AS smoker_code, vr.code AS region_code,
       CASE WHEN vs.code IS NULL OR vk.code IS NULL OR vr.code IS NULL THEN 'unseen_category' END AS error
FROM r JOIN st USING (f)
LEFT JOIN v vs ON vs.f = r.f AND vs.col = 'sex' AND vs.value = r.sex
LEFT JOIN v vk ON vk.f = r.f AND vk.col = 'smoker' AND vk.value = r.smoker
LEFT JOIN v vr ON vr.f = r.f AND vr.col = 'region' AND vr.value = r.region
"""

INSURANCE_FEATURE_MATRIX_SQL = f"""
WITH s AS ({SPLIT}),
t AS (SELECT * FROM s WHERE split = 'train'),
st AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(bmi) mb, stddev_pop(bmi) sb,
              avg(children) mc, stddev_pop(children) sc FROM t),
v AS (
  SELECT col, value, (row_number() OVER (PARTITION BY col ORDER BY value) - 1)::INT AS code FROM (
    SELECT DISTINCT 'sex' AS col, sex AS value FROM t
    UNION SELECT DISTINCT 'smoker', smoker FROM t
    UNION SELECT DISTINCT 'region', region FROM t
  )
)
SELECT s.policy_id, s.split,
       [CASE WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END, vs.code::DOUBLE,
        CASE WHEN sb = 0 THEN 0.0 ELSE (bmi - mb) / sb END,
        CASE WHEN sc = 0 THEN 0.0 ELSE (children - mc) / sc END, vk.code::DOUBLE, vr.code::DOUBLE] AS features,
       s.charges AS label
FROM s, st
JOIN v vs ON vs.col = 'sex' AND vs.value = s.sex
JOIN v vk ON vk.col = 'smoker' AND vk.value = s.smoker
JOIN v vr ON vr.col = 'region' AND vr.value = s.region
"""
