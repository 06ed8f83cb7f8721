"""DuckDB reference queries for the connector plans."""

from tickladder.plans import shared_sql as sql
from tickladder.plans import streams_sql

RESULTS_PER_JOB = f"""
    SELECT job, window_label, count(*) AS results, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT 'stats' AS job, window_label, ts FROM ({streams_sql.LIVE_WINDOW_STATS})
          UNION ALL
          SELECT 'score', window_label, ts FROM ({streams_sql.SCORES_FROM_PUBLISHED_STATS})
          UNION ALL
          SELECT 'load', window_label, ts FROM ({streams_sql.LOADED_SCORES}))
    GROUP BY ALL"""

DOCUMENTS_PER_SHARD = f"""
    WITH loads AS (
        SELECT shard_id, count(*) AS n FROM {sql.SCORE_ENTRIES} WHERE {sql.IS_ROUTED} GROUP BY ALL)
    SELECT shard_id, count(*) AS consumed, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, coalesce(max(n), 0) AS loaded
    FROM zscore_messages LEFT JOIN loads USING (shard_id) GROUP BY shard_id"""
