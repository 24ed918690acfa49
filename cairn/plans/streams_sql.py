"""Reference SQL (DuckDB dialect) for the final results of the streaming queries."""

REQUEST_VOLUME_STREAM_SQL = """
SELECT endpoint, date_trunc('hour', received_at) AS hour,
       count(DISTINCT request_id) AS requests, count(*) AS deliveries
FROM score_requests GROUP BY ALL
"""

LIVE_LEADERBOARD_SQL = """
SELECT experiment, rank::INT AS rank, run_id, score FROM (
  SELECT experiment, run_id, metrics['mae'] AS score,
         row_number() OVER (PARTITION BY experiment ORDER BY metrics['mae'], run_id) AS rank
  FROM runs WHERE metrics['mae'] IS NOT NULL AND NOT isnan(metrics['mae'])
) WHERE rank <= 3
"""
