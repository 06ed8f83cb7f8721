"""DuckDB reference queries for the batch statistics plans."""

from tickladder.plans import shared_sql as sql
from tickladder.plans.ingest_sql import SENT_POLLS

_KEY = "symbol, make_timestamp(us) AS ts, window_label"

_CUSTOM_WINDOW_SPECS = """(
    SELECT window_label, length_s * 1000000::BIGINT AS length,
           coalesce(slide_s, 10) * 1000000::BIGINT AS slide
    FROM ladder_rungs WHERE slide BETWEEN 1 AND length)"""

_SCALED_WINDOW_SPECS = f"""(
    SELECT window_label, length * 60 AS length, slide * 60 AS slide FROM {sql.STANDARD_WINDOW_SPECS})"""

_EVENT_TICKS = """(
    SELECT event_type AS symbol, epoch_us(ts) // 300000000 * 300000000 AS us,
           first(value ORDER BY ts, event_id, value) AS price
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL)"""

STANDARD_WINDOW_STATS = f"""
    SELECT {_KEY}, ticks, avg_price, std_price FROM {sql.window_stats(sql.TIMED_TICKS)}"""

CUSTOM_WINDOW_STATS = f"""
    SELECT {_KEY}, ticks, avg_price, std_price
    FROM {sql.window_stats(sql.TIMED_TICKS, _CUSTOM_WINDOW_SPECS)}"""

TUMBLING_ROLLUPS = f"""
    SELECT symbol, resolution, make_timestamp(us // 1000000 // s * s * 1000000) AS window_start,
           count(*) AS ticks, min(price) AS min_price, max(price) AS max_price,
           avg(price) AS avg_price, {sql.PRICE_STDDEV} AS std_price
    FROM {sql.PRICED_TICKS},
         (VALUES ('5s', 5), ('1m', 60), ('1h', 3600), ('1d', 86400)) AS lengths(resolution, s)
    GROUP BY ALL"""

LAST_PUBLISHED_STATS = f"""
    SELECT {_KEY}, avg_price, std_price, make_timestamp(published) AS published_at,
           messages, entries
    FROM {sql.LAST_PUBLISHED}"""

TICKS_WITH_STATS = f"""
    SELECT shard_id, msg_offset, window_label, symbol, make_timestamp(us) AS ts, price,
           avg_price, std_price
    FROM {sql.LIVE_TICKS} JOIN {sql.LAST_PUBLISHED} USING (symbol, us)"""

REPAIRED_WINDOWS = f"""
    SELECT symbol, make_timestamp(end_us) AS ts, window_label,
           count(*) FILTER (received - us > 10000000) AS late_ticks, count(*) AS ticks,
           avg(price) FILTER (received - us <= 10000000) AS old_avg_price,
           avg(price) AS avg_price, {sql.PRICE_STDDEV} AS std_price
    FROM {sql.assign_windows(sql.PRICED_TICKS)} GROUP BY ALL HAVING late_ticks > 0"""

ARCHIVE_SCORES = f"SELECT {_KEY}, zscore_price FROM {sql.exact_scores(sql.TIMED_TICKS)}"

INCREMENTAL_SCORES = f"""
    WITH later AS (SELECT * FROM {sql.TIMED_TICKS} WHERE received >= {sql.CUTOFF_US})
    SELECT {_KEY}, zscore_price,
           CASE WHEN (symbol, us) IN (SELECT (symbol, us) FROM later)
                  OR (symbol, us, window_label) IN
                     (SELECT (symbol, end_us, window_label) FROM {sql.assign_windows("later")})
                THEN 2 ELSE 1 END AS last_run
    FROM {sql.exact_scores(sql.TIMED_TICKS)}"""

EVENT_SCORES = f"SELECT {_KEY}, zscore_price FROM {sql.exact_scores(_EVENT_TICKS, _SCALED_WINDOW_SPECS)}"

LOADED_POLL_SCORES = f"""
    SELECT {_KEY}, target_name, zscore_price
    FROM {sql.exact_scores(SENT_POLLS)} JOIN {sql.ROUTES} USING (window_label)"""

COMPACTED_SCORES = f"""
    SELECT {_KEY}, max(z) AS zscore_price, count(*) AS copies,
           make_timestamp(min(loaded)) AS first_loaded_at
    FROM {sql.STORED_ROWS} GROUP BY ALL"""

NESTED_STORED_SCORES = f"""
    SELECT symbol, make_timestamp(us) AS ts,
           list(struct_pack("window" := window_label, zscore_price := z) ORDER BY window_label)
             AS zscores,
           count(*)::INT AS entries
    FROM (SELECT symbol, us, window_label, max(z) AS z FROM {sql.STORED_ROWS} GROUP BY ALL)
    GROUP BY ALL"""

EXPIRED_SCORE_SUMMARIES = f"""
    SELECT symbol, window_label, date_trunc('hour', make_timestamp(us)) AS hour_start,
           count(*) AS removed, count(DISTINCT us) AS instants,
           min(z) FILTER (isfinite(z)) AS min_zscore, max(z) FILTER (isfinite(z)) AS max_zscore
    FROM {sql.STORED_ROWS} WHERE us < {sql.CUTOFF_US} GROUP BY ALL"""
