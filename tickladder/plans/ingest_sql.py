"""DuckDB reference queries for the ingest plans."""

from tickladder.plans import shared_sql as sql

POLL_OUTCOMES = rf"""(
    WITH answers AS (
        SELECT *, epoch_us(fetched_at) AS fetched, {sql.json_object("body")} AS doc
        FROM poll_responses),
    parsed AS (
        SELECT *, doc ->> 'symbol' AS symbol,
               CASE WHEN regexp_full_match(doc ->> 'price', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN try_cast(doc ->> 'price' AS DOUBLE) END AS price,
               fetched - fetched % 1000000 % (greatest(poll_ms, 1) * 1000::BIGINT) AS us,
               coalesce(http_status < 400 AND poll_ms > 0 AND isfinite(price)
                        AND json_type(doc -> 'symbol') = 'VARCHAR', false) AS is_valid
        FROM answers)
    SELECT poll_id, collector_id, fetched, symbol, price, us,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN NOT is_valid THEN 'invalid'
                WHEN us = lag(us) OVER (PARTITION BY collector_id, is_valid ORDER BY poll_id)
                  THEN 'skipped'
                ELSE 'sent' END AS outcome
    FROM parsed)"""

SENT_POLLS = f"(SELECT * FROM {POLL_OUTCOMES} WHERE outcome = 'sent')"

EXTRACTED_TICKS = f"""
    SELECT poll_id, collector_id, symbol, price,
           strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp_text
    FROM {SENT_POLLS}"""

DECODED_TICKS = f"""
    SELECT shard_id, msg_offset, symbol, price, make_timestamp(us) AS ts FROM {sql.TICK_RECORDS}"""

REJECTED_TICKS = f"""
    SELECT shard_id, msg_offset, coalesce(octet_length(payload), 0) AS payload_bytes,
           CASE WHEN payload_bytes = 0 THEN 'empty'
                WHEN doc IS NULL THEN 'malformed'
                WHEN us IS NULL THEN 'no_time'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN price IS NULL THEN 'no_price'
                WHEN NOT isfinite(price) THEN 'not_finite' END AS reason
    FROM {sql.TICK_RECORDS} WHERE reason IS NOT NULL"""

UNNESTED_STATS = f"""
    SELECT shard_id, msg_offset, entry_no, make_timestamp(us) AS ts, symbol, window_label,
           avg_price, std_price
    FROM {sql.STATS_ENTRIES}"""

UNNESTED_SCORES = f"""
    SELECT shard_id, msg_offset, entry_no, make_timestamp(us) AS ts, symbol, window_label,
           zscore_price
    FROM {sql.SCORE_ENTRIES}"""

UNROUTED_SCORES = f"""
    SELECT shard_id, msg_offset, 0 AS entry_no, NULL::VARCHAR AS window_label,
           CASE WHEN doc IS NULL THEN 'malformed' ELSE 'no_entries' END AS reason
    FROM {sql.SCORE_RECORDS} ANTI JOIN {sql.SCORE_ENTRIES} USING (shard_id, msg_offset)
    UNION ALL
    SELECT shard_id, msg_offset, entry_no, window_label,
           CASE WHEN window_label IS NULL THEN 'no_label' ELSE 'unknown_label' END
    FROM {sql.SCORE_ENTRIES} ANTI JOIN score_routes USING (window_label)"""

TICKS_WITHOUT_REPEATED_TIMES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER arrivals AS n, lag(us) OVER arrivals AS previous,
               count(*) OVER (PARTITION BY symbol) AS total
        FROM {sql.TIMED_TICKS} WINDOW arrivals AS (PARTITION BY symbol ORDER BY received, tick_id))
    SELECT tick_id, symbol, make_timestamp(us) AS ts, price,
           coalesce(lead(n) OVER (PARTITION BY symbol ORDER BY n), total + 1) - n - 1 AS skipped
    FROM numbered WHERE us IS DISTINCT FROM previous"""

FIRST_TICKS_ON_GRID = f"""
    SELECT symbol, make_timestamp(us // 100000 * 100000) AS grid_ts,
           first(tick_id ORDER BY received, tick_id) AS tick_id,
           first(price ORDER BY received, tick_id) AS price, count(*) AS copies,
           strftime(grid_ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS grid_text
    FROM {sql.TIMED_TICKS} GROUP BY symbol, grid_ts"""

MERGED_ARCHIVE = f"""
    WITH archived AS (
        SELECT symbol, us, first(price ORDER BY received, tick_id) AS price
        FROM {sql.PRICED_TICKS} GROUP BY ALL),
    live AS (
        SELECT symbol, us, first(price ORDER BY appended, shard_id, msg_offset) AS price
        FROM {sql.PRICED_LIVE_TICKS} GROUP BY ALL)
    SELECT symbol, make_timestamp(us) AS ts, coalesce(archived.price, live.price) AS price,
           CASE WHEN archived.price IS NULL THEN 'topic' ELSE 'archive' END AS origin
    FROM archived FULL JOIN live USING (symbol, us)"""
