"""DuckDB reference queries for the model plans that can be expressed in SQL."""

from tickladder.plans import shared_sql as sql

MEAN_REVERSION = f"""
    WITH pairs AS (SELECT symbol, ln(previous) AS x, ln(close) AS y FROM {sql.MINUTE_RETURNS}),
    fits AS (
        SELECT symbol, count(*) AS pairs, regr_slope(y, x) AS phi, avg(x) AS mid_x, avg(y) AS mid_y
        FROM pairs GROUP BY symbol HAVING count(*) >= 10 AND min(x) < max(x))
    SELECT symbol, fits.pairs, phi,
           sqrt(sum((y - mid_y - phi * (x - mid_x)) ** 2) / (fits.pairs - 2)) AS residual_std,
           CASE WHEN phi > 0.001 AND phi < 0.999 THEN ln(0.5) / ln(phi) END AS half_life_minutes
    FROM pairs JOIN fits USING (symbol) GROUP BY symbol, fits.pairs, phi"""
