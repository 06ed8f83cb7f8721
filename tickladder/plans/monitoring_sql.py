"""DuckDB reference queries for the monitoring plans."""

from tickladder.plans import shared_sql as sql
from tickladder.plans.ingest_sql import POLL_OUTCOMES

COLLECTOR_HEALTH = f"""
    WITH polls AS (
        SELECT *, date_trunc('hour', make_timestamp(fetched)) AS hour_start,
               outcome NOT IN ('sent', 'skipped') AS failed
        FROM {POLL_OUTCOMES}),
    numbered AS (
        SELECT *, count(*) FILTER (NOT failed)
                    OVER (PARTITION BY collector_id, hour_start ORDER BY poll_id) AS successes
        FROM polls),
    streaks AS (
        SELECT *, count(*) FILTER (failed)
                    OVER (PARTITION BY collector_id, hour_start, successes) AS streak
        FROM numbered)
    SELECT collector_id, hour_start, count(*) AS polls,
           count(*) FILTER (outcome = 'timeout') AS timeouts,
           count(*) FILTER (outcome = 'http_error') AS http_errors,
           count(*) FILTER (outcome = 'invalid') AS invalid,
           count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'sent') AS sent, max(streak) AS longest_failure_run
    FROM streaks GROUP BY ALL"""

LOST_OFFSETS = """
    WITH records AS (
        SELECT 'tick_messages' AS topic, * FROM tick_messages
        UNION ALL SELECT 'stats_messages', * FROM stats_messages
        UNION ALL SELECT 'zscore_messages', * FROM zscore_messages),
    pairs AS (
        SELECT *, lag(msg_offset) OVER log AS lower, lag(appended_at) OVER log AS lower_at
        FROM records WINDOW log AS (PARTITION BY topic, shard_id ORDER BY msg_offset))
    SELECT topic, shard_id, lower + 1 AS first_missing, msg_offset - 1 AS last_missing,
           msg_offset - lower - 1 AS missing, make_timestamp(epoch_us(lower_at)) AS before_at,
           make_timestamp(epoch_us(appended_at)) AS after_at
    FROM pairs WHERE msg_offset - lower > 1"""

_TICK_PAIRS = f"""(
    SELECT *, lag(us) OVER events AS us_before, lag(price) OVER events AS price_before
    FROM {sql.DISTINCT_TICKS} WINDOW events AS (PARTITION BY symbol ORDER BY us, tick_id))"""

FEED_OUTAGES = f"""
    SELECT symbol, make_timestamp(us_before) AS gap_start, make_timestamp(us) AS gap_end,
           (us - us_before) / 1000000 AS gap_seconds, price_before, price AS price_after
    FROM {_TICK_PAIRS} WHERE us - us_before > 30000000"""

FROZEN_PRICES = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (price <> price_before OR us - us_before > 30000000)
                    OVER (PARTITION BY symbol ORDER BY us, tick_id) AS run
        FROM {_TICK_PAIRS})
    SELECT symbol, make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts,
           min(price) AS price, count(*) AS ticks
    FROM numbered GROUP BY symbol, run HAVING max(us) - min(us) >= 30000000"""

_NUMBERED_TICKS = f"(SELECT *, row_number() OVER () AS n FROM {sql.TIMED_TICKS})"

LATENESS_LOSSES = f"""
    WITH pairs AS (
        SELECT *, received - end_us > 10000000 AS is_missed FROM {sql.assign_windows(_NUMBERED_TICKS)})
    SELECT symbol, window_label, count(DISTINCT n) AS ticks, count(*) AS memberships,
           count(*) FILTER (is_missed) AS missed, count(DISTINCT n) FILTER (is_missed) AS ticks_hit,
           count(DISTINCT n) - count(DISTINCT n) FILTER (NOT is_missed) AS ticks_lost,
           count(DISTINCT end_us) FILTER (is_missed) AS windows_hit
    FROM pairs GROUP BY ALL"""

SCORING_COVERAGE = f"""
    WITH cases AS (
        SELECT symbol, window_label,
               CASE WHEN (us - length) % slide <> 0 THEN 'off_grid'
                    WHEN std_price IS NULL THEN 'no_history'
                    WHEN std_price <= 0.0001 THEN 'flat' ELSE 'scored' END AS outcome
        FROM (SELECT * FROM {sql.PRICED_TICKS}, {sql.STANDARD_WINDOW_SPECS})
        LEFT JOIN {sql.window_stats(sql.PRICED_TICKS)} USING (symbol, us, window_label))
    SELECT symbol, window_label, count(*) AS ticks,
           count(*) FILTER (outcome = 'off_grid') AS off_grid,
           count(*) FILTER (outcome = 'no_history') AS no_history,
           count(*) FILTER (outcome = 'flat') AS flat,
           count(*) FILTER (outcome = 'scored') AS scored
    FROM cases GROUP BY ALL"""

PUBLISHED_VS_COMPUTED_MEANS = f"""
    SELECT symbol, make_timestamp(us) AS ts, window_label, own.avg_price AS computed_avg,
           theirs.avg_price AS published_avg,
           CASE WHEN theirs.entries IS NULL THEN 'unpublished'
                WHEN computed_avg IS NULL THEN 'no_ticks'
                WHEN isfinite(published_avg)
                     AND abs(published_avg - computed_avg) <= 0.0001 * abs(computed_avg)
                  THEN 'agrees'
                ELSE 'differs' END AS status
    FROM {sql.window_stats(sql.PRICED_LIVE_TICKS)} AS own
    FULL JOIN {sql.LAST_PUBLISHED} AS theirs USING (symbol, us, window_label)"""

REVISION_BIAS = f"""
    WITH used AS (
        SELECT *, place = max(place) OVER (PARTITION BY symbol, us, window_label) AS is_last
        FROM {sql.STATS_ENTRIES}
        WHERE {sql.HAS_KEY} AND isfinite(avg_price) AND isfinite(std_price)),
    excesses AS (
        SELECT symbol, us, window_label, max({sql.Z}) - max({sql.Z}) FILTER (is_last) AS excess
        FROM {sql.PRICED_LIVE_TICKS} JOIN used USING (symbol, us) GROUP BY ALL)
    SELECT symbol, window_label, count(*) AS instants,
           count(*) FILTER (excess > 0.000001) AS inflated,
           avg(excess) AS mean_excess, max(excess) AS max_excess
    FROM excesses GROUP BY ALL"""

TOPIC_STORE_RECONCILIATION = f"""
    WITH topic AS (
        SELECT symbol, us, window_label, max(zscore_price) AS sent FROM {sql.SCORE_ENTRIES}
        WHERE {sql.HAS_KEY} AND {sql.IS_ROUTED} AND isfinite(zscore_price) GROUP BY ALL),
    store AS (
        SELECT symbol, us, window_label, max(z) AS kept, count(*) AS copies FROM {sql.STORED_ROWS}
        WHERE {sql.IS_ROUTED} AND isfinite(z) GROUP BY ALL)
    SELECT symbol, window_label, make_timestamp(us)::DATE AS utc_date,
           count(*) FILTER (kept IS NULL) AS topic_only,
           count(*) FILTER (sent IS NULL) AS store_only,
           count(*) FILTER (abs(sent - kept) <= 1e-9) AS agreeing,
           count(*) FILTER (abs(sent - kept) > 1e-9) AS differing,
           count(*) FILTER (copies > 1) AS doubled
    FROM topic FULL JOIN store USING (symbol, us, window_label) GROUP BY ALL"""
