"""DuckDB reference queries for the market plans."""

from tickladder.plans import shared_sql as sql

FORWARD_FILLED_PRICES = f"""
    WITH reach AS (
        SELECT *,
               unnest(range((us + 4999999) // 5000000 * 5000000, us + 60000000, 5000000)) AS point
        FROM {sql.DISTINCT_TICKS})
    SELECT symbol, make_timestamp(point) AS grid_ts, price, tick_id, make_timestamp(us) AS source_ts
    FROM reach
    QUALIFY row_number() OVER (PARTITION BY symbol, point ORDER BY us DESC, tick_id DESC) = 1"""

TIME_WEIGHTED_STATS = f"""
    WITH spans AS (
        SELECT *, least(lead(us) OVER (PARTITION BY symbol ORDER BY us, tick_id), us + 30000000)
                    AS until
        FROM {sql.DISTINCT_TICKS}),
    pieces AS (
        SELECT symbol, start, price, least(until, start + 300000000) - greatest(us, start) AS stood
        FROM (SELECT *, unnest(range(us // 300000000 * 300000000, until, 300000000)) AS start
              FROM spans WHERE until > us)),
    means AS (
        SELECT symbol, start, sum(stood * price) / sum(stood) AS avg_price FROM pieces GROUP BY ALL)
    SELECT symbol, make_timestamp(start) AS window_start, sum(stood) / 1000000 AS covered_seconds,
           avg_price,
           CASE WHEN min(price) = max(price) THEN 0
                ELSE sqrt(sum(stood * (price - avg_price) ** 2) / sum(stood)) END AS std_price
    FROM pieces JOIN means USING (symbol, start) GROUP BY ALL"""

HOURLY_VOLATILITY = f"""
    SELECT symbol, make_timestamp(minute // 60 * 3600000000) AS hour_start, count(*) AS minutes,
           sqrt(sum(move * move)) AS volatility, max(abs(move)) AS largest_move
    FROM {sql.MINUTE_RETURNS} GROUP BY ALL"""

DEEPEST_DRAWDOWNS = f"""
    WITH peaks AS (
        SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY us, tick_id) AS peak_price
        FROM {sql.POSITIVE_TICKS}),
    falls AS (
        SELECT *, 1 - price / peak_price AS drawdown,
               min(us) OVER (PARTITION BY symbol, peak_price) AS peak_us
        FROM peaks)
    SELECT symbol, drawdown, make_timestamp(peak_us) AS peak_ts, peak_price,
           make_timestamp(us) AS trough_ts, price AS trough_price
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, us, tick_id) = 1"""

BETAS_TO_LEAD = f"""
    WITH leader AS (
        SELECT symbol FROM {sql.POSITIVE_TICKS} GROUP BY symbol
        ORDER BY count(*) DESC, symbol LIMIT 1),
    led AS (SELECT * FROM {sql.MINUTE_RETURNS} JOIN leader USING (symbol))
    SELECT own.symbol, led.symbol AS lead_symbol, count(*) AS minutes,
           CASE WHEN count(DISTINCT led.move) > 1 THEN regr_slope(own.move, led.move) END AS beta,
           CASE WHEN count(DISTINCT led.move) > 1 AND count(DISTINCT own.move) > 1
                THEN corr(own.move, led.move) END AS correlation
    FROM {sql.MINUTE_RETURNS} AS own JOIN led USING (minute) GROUP BY ALL HAVING count(*) >= 3"""

BAND_BREAKOUTS = f"""
    WITH bands AS (
        SELECT symbol, us, avg_price - 2 * std_price AS lower_band,
               avg_price + 2 * std_price AS upper_band
        FROM {sql.window_stats(sql.PRICED_TICKS)} WHERE window_label = '5m' AND std_price > 0.0001),
    slots AS (SELECT symbol, us // 50000000 * 50000000 AS us, price FROM {sql.PRICED_TICKS})
    SELECT symbol, make_timestamp(us) AS ts, lower_band, upper_band, count(price) AS ticks,
           count(*) FILTER (price < lower_band) AS below,
           count(*) FILTER (price > upper_band) AS above
    FROM bands LEFT JOIN slots USING (symbol, us) GROUP BY ALL"""

MEAN_CROSSOVERS = f"""
    WITH reach AS (
        SELECT *, unnest(range((us // 50000000 + 1) * 50000000, us + 300000001, 50000000)) AS point
        FROM {sql.PRICED_TICKS}),
    sides AS (
        SELECT symbol, make_timestamp(point) AS ts,
               avg(price) FILTER (point - us <= 60000000) AS fast_mean, avg(price) AS slow_mean,
               CASE WHEN fast_mean > slow_mean THEN 'up' ELSE 'down' END AS direction
        FROM reach GROUP BY symbol, point HAVING abs(fast_mean - slow_mean) > 0.0001)
    SELECT symbol, ts, direction, lag(ts) OVER series AS previous_ts, fast_mean, slow_mean
    FROM sides WINDOW series AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY direction <> lag(direction) OVER series"""

RETURNS_BY_SCORE_BAND = f"""
    WITH quotes AS (
        SELECT symbol, us, arg_min(price, tick_id) AS price FROM {sql.POSITIVE_TICKS} GROUP BY ALL),
    outcomes AS (
        SELECT own.symbol, own.us, own.price, later.price AS later_price
        FROM quotes AS own ASOF JOIN quotes AS later
          ON own.symbol = later.symbol AND own.us + 60000000 >= later.us
        WHERE later.us > own.us + 30000000)
    SELECT window_label, trunc(greatest(-3, least(3, zscore_price)))::INT AS band,
           count(*) AS signals, count(*) FILTER (later_price > price) AS rises,
           avg(ln(later_price / price)) AS mean_return
    FROM {sql.exact_scores("quotes")} JOIN outcomes USING (symbol, us) GROUP BY ALL"""
