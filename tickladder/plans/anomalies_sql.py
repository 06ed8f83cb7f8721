"""DuckDB reference queries for the anomaly plans."""

from tickladder.plans import shared_sql as sql

_Z_PER_LABEL = ", ".join(
    f"max(z) FILTER (window_label = '{w}') AS z_{w}" for w in sql.LABELS
)

_ASOF_PER_LABEL = f"""(
    SELECT tick_id, symbol, tick_us, window_label,
           CASE WHEN avg_price IS NOT NULL THEN {sql.Z} END AS z
    FROM (SELECT tick_id, symbol, price, window_label, us AS tick_us,
                 us - (us - length) % slide AS us
          FROM {sql.DISTINCT_TICKS}, {sql.STANDARD_WINDOW_SPECS})
    LEFT JOIN {sql.window_stats(sql.DISTINCT_TICKS)} USING (symbol, us, window_label))"""

ASOF_SCORES = f"""
    SELECT tick_id, symbol, make_timestamp(tick_us) AS ts, {_Z_PER_LABEL}
    FROM {_ASOF_PER_LABEL} GROUP BY ALL"""

TRAILING_SCORES = f"""
    WITH histories AS (
        SELECT *, avg(price) OVER past AS avg_price, stddev_samp(price) OVER past AS std_price
        FROM {sql.DISTINCT_TICKS}, {sql.STANDARD_WINDOW_SPECS}
        WINDOW past AS (PARTITION BY symbol, window_label ORDER BY us
                        RANGE BETWEEN length PRECEDING AND 1 PRECEDING))
    SELECT tick_id, symbol, make_timestamp(us) AS ts, {_Z_PER_LABEL}
    FROM (SELECT *, CASE WHEN avg_price IS NOT NULL THEN {sql.Z} END AS z FROM histories)
    GROUP BY ALL"""

ROBUST_SCORES = f"""
    WITH ticks AS (SELECT *, us // 300000000 AS slot FROM {sql.DISTINCT_TICKS}),
    histories AS (
        SELECT symbol, slot + 1 AS slot, median_price, median(abs(price - median_price)) AS mad
        FROM (SELECT *, median(price) OVER (PARTITION BY symbol, slot) AS median_price FROM ticks)
        GROUP BY ALL)
    SELECT tick_id, symbol, make_timestamp(us) AS ts, median_price, mad,
           CASE WHEN 1.4826 * mad > 0.0001 THEN (price - median_price) / (1.4826 * mad)
                ELSE 0 END AS robust_z
    FROM ticks JOIN histories USING (symbol, slot)"""

SCORE_CALIBRATION = f"""
    SELECT window_label, period, count(*) AS scores, count(*) FILTER (z = 0) AS zeros,
           count(*) FILTER (abs(z) >= 2) AS beyond_2, count(*) FILTER (abs(z) >= 3) AS beyond_3,
           avg(z) AS mean_zscore, stddev_samp(z) AS std_zscore
    FROM (SELECT *, unnest([strftime(make_timestamp(us), '%Y-%m-%d'), 'all']) AS period
          FROM {sql.FINITE_SCORES})
    GROUP BY ALL"""

_LADDER_SCORES = f"""(
    SELECT * FROM {sql.FINITE_SCORES} JOIN {sql.STANDARD_WINDOW_SPECS} USING (window_label))"""

SCORES_SIDE_BY_SIDE = f"""
    WITH newest AS (
        SELECT instant.symbol, instant.us, window_label, arg_max(z, score.us) AS z
        FROM (SELECT DISTINCT symbol, us FROM {_LADDER_SCORES}) AS instant
        JOIN {_LADDER_SCORES} AS score ON instant.symbol = score.symbol
         AND instant.us >= score.us AND instant.us < score.us + slide
        GROUP BY ALL)
    SELECT symbol, make_timestamp(us) AS ts, {_Z_PER_LABEL},
           (count(*) FILTER (z >= 3))::INT AS high_windows,
           (count(*) FILTER (z <= -3))::INT AS low_windows
    FROM newest GROUP BY ALL"""

EXTREME_EPISODES = f"""
    WITH steps AS (
        SELECT *, coalesce(abs(lag(z) OVER series) >= 3 AND lag(z) OVER series * z > 0
                           AND us - lag(us) OVER series <= slide, false) AS goes_on
        FROM {_LADDER_SCORES} WINDOW series AS (PARTITION BY symbol, window_label ORDER BY us)),
    numbered AS (
        SELECT *, count(*) FILTER (NOT goes_on)
                    OVER (PARTITION BY symbol, window_label ORDER BY us) AS episode
        FROM steps WHERE abs(z) >= 3)
    SELECT symbol, window_label, make_timestamp(min(us)) AS first_ts,
           make_timestamp(max(us)) AS last_ts,
           CASE WHEN min(z) > 0 THEN 'up' ELSE 'down' END AS direction, count(*) AS scores,
           first(z ORDER BY abs(z) DESC, us) AS peak_zscore,
           make_timestamp(first(us ORDER BY abs(z) DESC, us)) AS peak_ts
    FROM numbered GROUP BY symbol, window_label, episode"""

MOST_EXTREME_SYMBOLS = f"""
    WITH peaks AS (
        SELECT *, make_timestamp(us)::DATE AS utc_date FROM {sql.FINITE_SCORES}
        QUALIFY row_number()
          OVER (PARTITION BY utc_date, window_label, symbol ORDER BY abs(z) DESC, us) = 1)
    SELECT utc_date, window_label,
           (row_number() OVER (PARTITION BY utc_date, window_label
                               ORDER BY abs(z) DESC, us, symbol))::INT AS place,
           symbol, make_timestamp(us) AS ts, z AS zscore_price
    FROM peaks QUALIFY place <= 10"""

MARKET_BREADTH = f"""
    SELECT make_timestamp(us) AS ts, window_label, count(*) AS symbols,
           count(*) FILTER (z >= 3) AS high_symbols, count(*) FILTER (z <= -3) AS low_symbols,
           median(z) AS median_zscore,
           greatest(high_symbols, low_symbols) >= greatest(2, symbols / 4) AS market_wide
    FROM {sql.FINITE_SCORES} GROUP BY us, window_label"""

THRESHOLD_QUALITY = f"""
    WITH verdicts AS (
        SELECT tick_id, last(is_bad ORDER BY reviewed_at, review_id) AS is_bad
        FROM tick_reviews WHERE is_bad IS NOT NULL GROUP BY tick_id),
    judged AS (SELECT * FROM {_ASOF_PER_LABEL} JOIN verdicts USING (tick_id)),
    choices AS (
        SELECT window_label, unnest([2, 3, 4, 6, 10]) AS threshold FROM {sql.STANDARD_WINDOW_SPECS})
    SELECT window_label, threshold, count(*) FILTER (abs(z) >= threshold AND is_bad) AS hits,
           count(*) FILTER (abs(z) >= threshold AND NOT is_bad) AS false_alarms,
           count(*) FILTER (coalesce(abs(z), 0) < threshold AND is_bad) AS misses,
           hits / nullif(hits + false_alarms, 0) AS alert_precision,
           hits / nullif(hits + misses, 0) AS alert_recall
    FROM choices LEFT JOIN judged USING (window_label) GROUP BY window_label, threshold"""
