"""Reference SQL (DuckDB dialect) for the run-history, registry and staging queries."""


def _usable(metric: str, col: str = "metrics") -> str:
    return f"({col}['{metric}'] IS NOT NULL AND NOT isnan({col}['{metric}']))"


def _val(metric: str, col: str = "metrics") -> str:
    return f"CASE WHEN NOT isnan({col}['{metric}']) THEN {col}['{metric}'] END"


RUN_METRICS_LONG_SQL = """
SELECT run_id, experiment, 'param' AS kind, e.key AS name, e.value AS text_value, NULL::DOUBLE AS number
FROM runs, unnest(map_entries(params)) t(e)
UNION ALL
SELECT run_id, experiment, 'metric' AS kind, e.key AS name, NULL::VARCHAR AS text_value, e.value AS number
FROM runs, unnest(map_entries(metrics)) t(e)
"""

BEST_RUN_SQL = f"""
SELECT experiment, run_id, score, usable_runs, model_uri FROM (
  SELECT experiment, run_id, model_uri, metrics['mae'] AS score,
         row_number() OVER (PARTITION BY experiment ORDER BY metrics['mae'], run_id) AS rn,
         count(*) OVER (PARTITION BY experiment) AS usable_runs
  FROM runs WHERE {_usable('mae')}
) WHERE rn = 1
"""

BEST_TRIAL_LAST_REPORT_SQL = """
WITH last AS (
  SELECT experiment, trial_id, step AS last_step,
         CASE WHEN NOT isnan(metrics['loss']) THEN metrics['loss'] END AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY experiment, trial_id ORDER BY step DESC) AS rn FROM trial_reports)
  WHERE rn = 1
)
SELECT experiment, trial_id, last_step, score FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY score, trial_id) AS rn FROM last WHERE score IS NOT NULL
) WHERE rn = 1
"""

LATEST_RUN_WITH_PARAM_SQL = """
SELECT experiment, run_id, started_at, model_uri FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id DESC) AS rn
  FROM runs WHERE map_contains(params, 'knn_metric')
) WHERE rn = 1
"""

IMPROVEMENT_GATE_SQL = f"""
SELECT experiment, run_id, started_at, score,
       prev IS NULL OR score < prev AS kept
FROM (
  SELECT experiment, run_id, started_at, metrics['mae'] AS score,
         min(metrics['mae']) OVER (PARTITION BY experiment ORDER BY started_at, run_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM runs WHERE {_usable('mae')}
)
"""

FOLD_SUMMARY_SQL = f"""
WITH f AS (
  SELECT experiment, trial_id, TRY_CAST(params['fold'] AS INTEGER) AS fold,
         {_val('train_mae')} AS train_mae, {_val('val_mae')} AS val_mae,
         {_val('train_mse')} AS train_mse, {_val('val_mse')} AS val_mse
  FROM runs WHERE trial_id IS NOT NULL AND map_contains(params, 'fold')
),
b AS (
  SELECT experiment, trial_id, fold AS best_fold FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment, trial_id ORDER BY val_mae, fold) AS rn
    FROM f WHERE val_mae IS NOT NULL
  ) WHERE rn = 1
)
SELECT experiment, trial_id, count(*) AS folds, avg(train_mae) AS train_mae, avg(val_mae) AS val_mae,
       avg(train_mse) AS train_mse, avg(val_mse) AS val_mse, any_value(b.best_fold) AS best_fold
FROM f LEFT JOIN b USING (experiment, trial_id) GROUP BY experiment, trial_id
"""

LEARNING_CURVE_SUMMARY_SQL = f"""
WITH u AS (
  SELECT DISTINCT experiment, trial_id, step, metrics['mae'] AS v FROM trial_reports WHERE {_usable('mae')}
),
r AS (
  SELECT *, (min({{'v': v, 'step': step}}) OVER (PARTITION BY experiment, trial_id ORDER BY step
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).step AS best_so_far
  FROM u
)
SELECT experiment, trial_id, min(v) AS best_value,
       arg_min(step, {{'v': v, 'step': step}}) AS best_step, max(step) AS last_step,
       min(step) FILTER (WHERE step - best_so_far >= 10) AS stop_step,
       arg_max(v, step) AS final_value
FROM r GROUP BY experiment, trial_id
"""

SUCCESSIVE_HALVING_SQL = f"""
WITH RECURSIVE v AS (
  SELECT DISTINCT experiment, trial_id, step, metrics['loss'] AS value
  FROM trial_reports WHERE step > 0 AND (step & (step - 1)) = 0 AND {_usable('loss')}
),
h(experiment, rung, trial_id, value, kept) AS (
  SELECT experiment, step, trial_id, value,
         row_number() OVER (PARTITION BY experiment ORDER BY value, trial_id)
           <= ceil(count(*) OVER (PARTITION BY experiment) / 2.0)
  FROM v WHERE step = 1
  UNION ALL
  SELECT v.experiment, v.step, v.trial_id, v.value,
         row_number() OVER (PARTITION BY v.experiment ORDER BY v.value, v.trial_id)
           <= ceil(count(*) OVER (PARTITION BY v.experiment) / 2.0)
  FROM v JOIN h ON v.experiment = h.experiment AND v.trial_id = h.trial_id AND v.step = h.rung * 2
  WHERE h.kept
)
SELECT experiment, rung, trial_id, value, kept FROM h
"""

EXPERIMENT_SUMMARY_SQL = f"""
WITH r AS (
  SELECT experiment, count(*) AS runs, count(*) FILTER (WHERE status = 'FINISHED') AS finished,
         count(*) FILTER (WHERE status = 'FAILED') AS failed, min(started_at) AS first_started,
         max(started_at) AS last_started, count(DISTINCT experimenter) AS experimenters,
         min({_val('mae')}) AS best_mae
  FROM runs GROUP BY experiment
),
t AS (
  SELECT experiment, count(DISTINCT trial_id) AS trials, count(DISTINCT (trial_id, step)) AS reports,
         max(step) AS max_step
  FROM trial_reports GROUP BY experiment
)
SELECT coalesce(r.experiment, t.experiment) AS experiment, coalesce(runs, 0) AS runs,
       coalesce(finished, 0) AS finished, coalesce(failed, 0) AS failed, first_started, last_started,
       coalesce(experimenters, 0) AS experimenters, best_mae, coalesce(trials, 0) AS trials,
       coalesce(reports, 0) AS reports, max_step
FROM r FULL OUTER JOIN t ON r.experiment = t.experiment
"""

STAGED_TOP_K_SQL = """
SELECT experiment_name, id, val_mae, rank FROM (
  SELECT experiment_name, id, val_mae,
         row_number() OVER (PARTITION BY experiment_name ORDER BY val_mae, id) AS rank
  FROM staged_trials WHERE val_mae IS NOT NULL
) WHERE rank <= 3
"""

_CKPT = r"^(\d+\.\d{3})_(\d+\.\d{3})_(.+)_(\d{6})_(\d{6})$"

CHECKPOINT_METRICS_SQL = f"""
WITH m AS (
  SELECT id, checkpoint,
         coalesce(regexp_matches(checkpoint, '{_CKPT}'), false) AS matches,
         regexp_extract(checkpoint, '{_CKPT}', 4) AS d, regexp_extract(checkpoint, '{_CKPT}', 5) AS c
  FROM staged_trials
),
p AS (
  SELECT *, CASE WHEN matches THEN TRY_CAST('20' || substr(d, 1, 2) || '-' || substr(d, 3, 2) || '-' || substr(d, 5, 2)
                   || ' ' || substr(c, 1, 2) || ':' || substr(c, 3, 2) || ':' || substr(c, 5, 2) AS TIMESTAMP) END AS ts
  FROM m
),
q AS (
  SELECT id, matches AND ts IS NOT NULL AS parsed,
         CASE WHEN matches AND ts IS NOT NULL THEN TRY_CAST(regexp_extract(checkpoint, '{_CKPT}', 1) AS DOUBLE) END AS mae,
         CASE WHEN matches AND ts IS NOT NULL THEN TRY_CAST(regexp_extract(checkpoint, '{_CKPT}', 2) AS DOUBLE) END AS mse,
         CASE WHEN matches AND ts IS NOT NULL THEN regexp_extract(checkpoint, '{_CKPT}', 3) END AS experiment,
         CASE WHEN matches AND ts IS NOT NULL THEN ts END AS saved_at
  FROM p
)
SELECT *, CASE WHEN parsed THEN row_number() OVER (PARTITION BY experiment ORDER BY mae, id) END AS rank FROM q
"""

EXPERIMENT_FINALIZE_SQL = """
WITH best AS (
  SELECT experiment_name, id, val_mae FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY val_mae, id) AS rn
    FROM staged_trials WHERE val_mae IS NOT NULL
  ) WHERE rn = 1
),
purged AS (SELECT experiment_name, count(*) AS purged FROM staged_trials GROUP BY experiment_name),
j AS (
  SELECT b.experiment_name, b.id, b.val_mae AS best, m.val_mae AS stored, p.purged
  FROM best b JOIN purged p USING (experiment_name) LEFT JOIN model_metadata m USING (experiment_name)
)
SELECT experiment_name,
       CASE WHEN stored IS NULL THEN 'insert' WHEN stored > best THEN 'update' ELSE 'keep' END AS action,
       id AS staged_id,
       CASE WHEN stored IS NULL OR stored > best THEN best ELSE stored END AS val_mae,
       purged
FROM j
"""

CHAMPION_PROMOTION_SQL = """
WITH prod AS (
  SELECT DISTINCT ON (model_name) * FROM champions WHERE alias = 'production'
),
scored AS (
  SELECT r.experiment, r.run_id, r.model_uri, coalesce(p.metric, 'mae') AS metric,
         r.metrics[coalesce(p.metric, 'mae')] AS score
  FROM runs r LEFT JOIN prod p ON p.model_name = r.experiment
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY score, run_id) AS rn
    FROM scored WHERE score IS NOT NULL AND NOT isnan(score)
  ) WHERE rn = 1
),
d AS (
  SELECT b.experiment AS model_name, b.metric, b.run_id, b.score, b.model_uri,
         p.run_id AS s_run, p.metric_score AS s_score, p.model_uri AS s_uri,
         CASE WHEN p.run_id IS NULL THEN 'insert' WHEN p.metric_score >= b.score THEN 'update' ELSE 'keep' END AS action
  FROM best b LEFT JOIN prod p ON p.model_name = b.experiment
)
SELECT model_name, action, metric,
       CASE WHEN action = 'keep' THEN s_run ELSE run_id END AS run_id,
       CASE WHEN action = 'keep' THEN s_score ELSE score END AS metric_score,
       CASE WHEN action = 'keep' THEN s_uri ELSE model_uri END AS model_uri
FROM d
"""

CHAMPION_RESOLUTION_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, endpoint, model_name FROM score_requests),
n AS (
  SELECT request_id, coalesce(model_name, CASE endpoint WHEN 'insurance' THEN 'insurance_main'
                                               WHEN 'temperature' THEN 'forecast_main'
                                               WHEN 'digits' THEN 'digits_main' END) AS model_name
  FROM r
),
prod AS (SELECT DISTINCT ON (model_name) * FROM champions WHERE alias = 'production')
SELECT n.request_id, n.model_name, p.run_id, p.model_uri,
       CASE WHEN p.run_id IS NULL THEN 'unknown_model' END AS error
FROM n LEFT JOIN prod p ON p.model_name = n.model_name
"""

CHAMPION_TIMELINE_SQL = f"""
WITH p AS (SELECT DISTINCT ON (model_name) model_name, metric FROM champions WHERE alias = 'production'),
s AS (
  SELECT r.experiment, r.run_id, r.started_at, r.metrics[coalesce(p.metric, 'mae')] AS score
  FROM runs r LEFT JOIN p ON p.model_name = r.experiment
),
m AS (
  SELECT *, min(score) OVER (PARTITION BY experiment ORDER BY started_at, run_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lowest
  FROM s WHERE score IS NOT NULL AND NOT isnan(score)
),
l AS (
  SELECT experiment, run_id, score, started_at AS live_from,
         lead(started_at) OVER (PARTITION BY experiment ORDER BY started_at, run_id) AS live_to
  FROM m WHERE lowest IS NULL OR score <= lowest
),
q AS (
  SELECT c.model_name, t.received_at FROM ({CHAMPION_RESOLUTION_SQL}) c
  JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) t USING (request_id)
)
SELECT l.*, (SELECT count(*) FROM q WHERE q.model_name = l.experiment AND q.received_at >= l.live_from
                                      AND (l.live_to IS NULL OR q.received_at < l.live_to)) AS requests
FROM l
"""

SEARCH_PARAM_EFFECT_SQL = r"""
WITH p AS (
  SELECT run_id, experiment, unnest(map_entries(params)) AS e FROM runs WHERE trial_id IS NOT NULL
),
x AS (
  SELECT run_id, experiment, e.key AS param, try_cast(trim(e.value) AS DOUBLE) AS x FROM p
  WHERE regexp_full_match(trim(e.value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
),
y AS (SELECT run_id, unnest(map_entries(metrics)) AS e FROM runs),
v AS (
  SELECT experiment, param, e.key AS metric, x, e.value AS y FROM x JOIN y USING (run_id)
  WHERE isfinite(x) AND e.value IS NOT NULL AND NOT isnan(e.value)
),
k AS (
  SELECT *, rank() OVER (PARTITION BY experiment, param, metric ORDER BY x)
            + (count(*) OVER (PARTITION BY experiment, param, metric, x) - 1) / 2 AS rx,
         rank() OVER (PARTITION BY experiment, param, metric ORDER BY y)
            + (count(*) OVER (PARTITION BY experiment, param, metric, y) - 1) / 2 AS ry
  FROM v
)
SELECT experiment, param, metric, count(*) AS runs,
       CASE WHEN count(DISTINCT y) > 1 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS effect
FROM k GROUP BY ALL HAVING count(DISTINCT x) > 1
"""

STAGED_CHECKPOINT_ORPHANS_SQL = r"""
WITH f AS (SELECT name, max(size_bytes) AS size_bytes FROM checkpoint_files GROUP BY name),
n AS (
  SELECT coalesce(s.checkpoint, f.name) AS checkpoint, s.id, f.size_bytes
  FROM (SELECT id, checkpoint FROM staged_trials WHERE checkpoint IS NOT NULL) s FULL JOIN f ON f.name = s.checkpoint
),
g AS (
  SELECT *, regexp_extract(checkpoint, '^\d+\.\d{3}_\d+\.\d{3}_(.+)_\d{6}_\d{6}$', 1) AS experiment,
         try_strptime(regexp_extract(checkpoint, '_(\d{6}_\d{6})$', 1), '%y%m%d_%H%M%S') AS saved_at
  FROM n
)
SELECT checkpoint, id, experiment, saved_at, size_bytes FROM g
WHERE experiment <> '' AND saved_at IS NOT NULL
  AND experiment NOT IN (SELECT experiment_name FROM staged_trials)
  AND experiment NOT IN (SELECT experiment_name FROM model_metadata)
"""
