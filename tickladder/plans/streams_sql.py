"""DuckDB SQL queries for the expected final results of the streaming plans."""

from tickladder.plans import shared_sql as sql
from tickladder.plans.ingest_sql import POLL_OUTCOMES

_KEY = "symbol, make_timestamp(us) AS ts, window_label"
_ENTRY_COUNT = "(count(*) OVER (PARTITION BY symbol, us))::INT AS entries"

_GLOBAL_WATERMARK_US = f"""(
    SELECT CASE WHEN count(newest) = 2 THEN min(newest) - 10000000 END
    FROM (SELECT max(us) AS newest FROM {sql.LIVE_TICKS}
          UNION ALL SELECT max(us) FROM {sql.STATS_RECORDS} WHERE symbol IS NOT NULL))"""

_DELIVERED_TICKS = f"""(
    SELECT *, CASE WHEN received < {sql.CUTOFF_US} - 900000000 THEN 1
                   WHEN received < {sql.CUTOFF_US} THEN 2
                   WHEN received < {sql.CUTOFF_US} + 900000000 THEN 3
                   ELSE 4 END AS delivery
    FROM {sql.PRICED_TICKS})"""

DISTINCT_POLL_TIMESTAMPS = f"""
    SELECT DISTINCT collector_id, symbol, make_timestamp(us) AS ts
    FROM {POLL_OUTCOMES} WHERE outcome IN ('sent', 'skipped')"""

LIVE_WINDOW_STATS = f"""
    SELECT {_KEY}, avg_price, std_price, {_ENTRY_COUNT} FROM {sql.window_stats(sql.LIVE_TICKS)}"""

SCORES_FROM_PUBLISHED_STATS = f"""
    SELECT {_KEY}, max({sql.Z}) AS zscore_price, {_ENTRY_COUNT}
    FROM {sql.LIVE_TICKS} JOIN {sql.STATS_ENTRIES} USING (symbol, us)
    WHERE window_label IS NOT NULL AND us <= {_GLOBAL_WATERMARK_US}
    GROUP BY symbol, us, window_label"""

LOADED_SCORES = f"""
    SELECT target_name, make_timestamp(us) AS ts, symbol, window_label, zscore_price
    FROM {sql.SCORE_ENTRIES} JOIN {sql.ROUTES} USING (window_label)"""

FINAL_PIPELINE_SCORES = f"""
    SELECT {_KEY}, target_name, zscore_price
    FROM {sql.exact_scores(sql.LIVE_TICKS)} JOIN {sql.ROUTES} USING (window_label)
    WHERE us <= (SELECT max(us) - 30000000 FROM {sql.LIVE_TICKS})"""

CURRENT_SCORES = f"""
    WITH stored AS (
        SELECT symbol, us, window_label, last(z ORDER BY loaded, score_id) AS z, true AS found
        FROM {sql.STORED_ROWS} WHERE {sql.IS_ROUTED} GROUP BY ALL),
    sent AS (
        SELECT symbol, us, window_label, last(zscore_price ORDER BY place) AS z, true AS found
        FROM {sql.SCORE_ENTRIES} WHERE {sql.HAS_KEY} AND {sql.IS_ROUTED} GROUP BY ALL)
    SELECT {_KEY}, CASE WHEN sent.found THEN sent.z ELSE stored.z END AS zscore_price,
           CASE WHEN sent.found AND stored.found THEN 'updated'
                WHEN sent.found THEN 'inserted' ELSE 'kept' END AS origin
    FROM stored FULL JOIN sent USING (symbol, us, window_label)"""

SHARD_CONSUMPTION = f"""
    WITH loads AS (
        SELECT shard_id, msg_offset, count(*) AS n
        FROM {sql.SCORE_ENTRIES} WHERE {sql.IS_ROUTED} GROUP BY ALL),
    records AS (
        SELECT shard_id, msg_offset,
               coalesce(msg_offset > max(msg_offset)
                          FILTER (epoch_us(appended_at) < {sql.CUTOFF_US})
                          OVER (PARTITION BY shard_id), true) AS is_new
        FROM zscore_messages)
    SELECT shard_id, count(*) FILTER (NOT is_new) AS skipped, count(*) FILTER (is_new) AS consumed,
           min(msg_offset) FILTER (is_new) AS first_offset,
           max(msg_offset) FILTER (is_new) AS last_offset,
           coalesce(sum(n) FILTER (is_new), 0)::BIGINT AS loaded
    FROM records LEFT JOIN loads USING (shard_id, msg_offset) GROUP BY shard_id"""

CLOSED_WINDOW_STATS = f"""
    SELECT {_KEY}, ticks, avg_price, std_price FROM {sql.window_stats(sql.TIMED_TICKS)}
    WHERE us <= (SELECT max(us) - 10000000 FROM {sql.TIMED_TICKS})"""

PROVISIONAL_STATS = f"""
    WITH entered AS (
        SELECT symbol, end_us AS us, window_label, price, delivery AS arrived
        FROM {sql.assign_windows(_DELIVERED_TICKS)}),
    touched AS (SELECT DISTINCT symbol, us, window_label, arrived AS delivery FROM entered)
    SELECT delivery, {_KEY}, count(*) AS ticks, avg(price) AS avg_price,
           {sql.PRICE_STDDEV} AS std_price
    FROM touched JOIN entered USING (symbol, us, window_label)
    WHERE arrived <= delivery GROUP BY ALL"""

STATS_WITHOUT_LATE_TICKS = f"""
    WITH cutoffs AS (
        SELECT delivery,
               max(max(us))
                 OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 10000000 AS cutoff
        FROM {_DELIVERED_TICKS} GROUP BY delivery)
    SELECT symbol, make_timestamp(end_us) AS ts, window_label, count(*) AS ticks,
           avg(price) AS avg_price
    FROM {sql.assign_windows(_DELIVERED_TICKS)} JOIN cutoffs USING (delivery)
    WHERE (cutoff IS NULL OR end_us > cutoff)
      AND end_us <= (SELECT max(us) - 10000000 FROM {sql.PRICED_TICKS})
    GROUP BY ALL"""

CLOSED_SCORES = f"""
    SELECT {_KEY}, zscore_price FROM {sql.exact_scores(sql.DISTINCT_TICKS)}
    WHERE us <= (SELECT max(us) - 10000000 FROM {sql.PRICED_TICKS})"""

LIVE_TICKS_ON_GRID = f"""
    SELECT symbol, make_timestamp(us // 100000 * 100000) AS grid_ts,
           first(price ORDER BY appended, shard_id, msg_offset) AS price
    FROM {sql.PRICED_LIVE_TICKS} GROUP BY ALL"""

UNMATCHED_TICKS = f"""
    SELECT shard_id, msg_offset, symbol, make_timestamp(us) AS ts, price
    FROM {sql.LIVE_TICKS}
    ANTI JOIN (SELECT symbol, us FROM {sql.STATS_ENTRIES} WHERE {sql.HAS_KEY}) USING (symbol, us)
    WHERE us % 5000000 = 0 AND us < {_GLOBAL_WATERMARK_US}"""

MINUTE_BARS = f"""
    SELECT symbol, date_trunc('minute', make_timestamp(us)) AS minute_start, count(*) AS ticks,
           first(price ORDER BY us, appended, shard_id, msg_offset) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY us, appended, shard_id, msg_offset) AS close_price
    FROM {sql.PRICED_LIVE_TICKS} GROUP BY ALL"""

FEED_SESSIONS = f"""
    WITH steps AS (
        SELECT *, us - lag(us) OVER (PARTITION BY symbol ORDER BY us) AS gap
        FROM {sql.TIMED_TICKS}),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY symbol ORDER BY us) AS n
        FROM steps)
    SELECT symbol, make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts,
           count(*) AS ticks, (SELECT max(us) FROM steps) - max(us) > 60000000 AS silent
    FROM numbered GROUP BY symbol, n"""

LATEST_SCORES = f"""
    SELECT symbol, window_label, make_timestamp(max(us)) AS ts,
           last(zscore_price ORDER BY us, place) AS zscore_price
    FROM {sql.SCORE_ENTRIES}
    WHERE {sql.HAS_KEY} AND {sql.IS_ROUTED} AND isfinite(zscore_price) GROUP BY ALL"""

SCORE_ALERTS = f"""
    WITH sizes AS (
        SELECT symbol, window_label, us, abs(max(zscore_price)) AS size
        FROM {sql.SCORE_ENTRIES} WHERE {sql.HAS_KEY} AND isfinite(zscore_price) GROUP BY ALL),
    states AS (
        SELECT *,
               last_value(CASE WHEN size >= 3 THEN true WHEN size < 1 THEN false END IGNORE NULLS)
                 OVER (PARTITION BY symbol, window_label ORDER BY us) AS is_open,
               min(us) FILTER (size < 1)
                 OVER (PARTITION BY symbol, window_label ORDER BY us DESC) AS next_calm
        FROM sizes)
    SELECT symbol, window_label, make_timestamp(min(us)) AS raised_at,
           make_timestamp(next_calm) AS cleared_at, count(*) AS scores, max(size) AS peak
    FROM states WHERE is_open GROUP BY symbol, window_label, next_calm"""
