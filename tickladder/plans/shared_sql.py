"""Shared SQL fragments for the DuckDB reference queries used to test the plans.

The queries expect each input table to be registered as a view of the same name. They favor clarity
over performance: every tick is joined to every window, and each symbol's full history is sorted.
Timestamps are represented internally as epoch microseconds, named `us`.
"""

CUTOFF_US = "epoch_us(TIMESTAMP '2025-03-01 00:00:00')"
LABELS = ("30s", "1m", "5m", "15m", "30m", "1h")

STANDARD_WINDOW_SPECS = """(
    SELECT window_label, length_s * 1000000::BIGINT AS length, slide_s * 1000000::BIGINT AS slide
    FROM (VALUES ('30s', 30, 5), ('1m', 60, 10), ('5m', 300, 50), ('15m', 900, 120),
                 ('30m', 1800, 300), ('1h', 3600, 600)) rungs(window_label, length_s, slide_s))"""

TIMED_TICKS = """(
    SELECT tick_id, symbol, price, epoch_us(ts) AS us, epoch_us(received_at) AS received
    FROM price_ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL)"""
PRICED_TICKS = f"(SELECT * FROM {TIMED_TICKS} WHERE isfinite(price))"
POSITIVE_TICKS = f"(SELECT * FROM {PRICED_TICKS} WHERE price > 0)"
DISTINCT_TICKS = f"(SELECT DISTINCT * FROM {PRICED_TICKS})"

ROUTES = """(
    SELECT window_label, arg_min(target_name, route_id) AS target_name
    FROM score_routes GROUP BY window_label)"""

STORED_ROWS = """(
    SELECT score_id, symbol, epoch_us(ts) AS us, window_label, zscore_price AS z,
           epoch_us(loaded_at) AS loaded
    FROM stored_scores WHERE symbol IS NOT NULL AND ts IS NOT NULL)"""
FINITE_SCORES = f"""(
    SELECT symbol, us, window_label, max(z) AS z
    FROM {STORED_ROWS} WHERE isfinite(z) GROUP BY ALL)"""

MINUTE_CLOSES = f"""(
    SELECT symbol, us // 60000000 AS minute, arg_max(price, (us, tick_id)) AS close
    FROM {POSITIVE_TICKS} GROUP BY ALL)"""
MINUTE_RETURNS = f"""(
    SELECT later.symbol, later.minute, earlier.close AS previous, later.close,
           ln(later.close / earlier.close) AS move
    FROM {MINUTE_CLOSES} AS later JOIN {MINUTE_CLOSES} AS earlier
      ON later.symbol = earlier.symbol AND later.minute = earlier.minute + 1)"""

Z = "CASE WHEN std_price > 0.0001 THEN (price - avg_price) / std_price ELSE 0 END"
PRICE_STDDEV = """
    CASE WHEN count(price) < 2 THEN 0
         WHEN NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
         ELSE stddev_samp(price) FILTER (isfinite(price)) END"""


def assign_windows(ticks: str, window_specs: str = STANDARD_WINDOW_SPECS) -> str:
    """Build a subquery with one row per tick and containing window, including its `end_us`."""
    return f"""(
        SELECT *, unnest(range(us - (us % slide + slide) % slide + length, us, -slide)) AS end_us
        FROM {ticks}, {window_specs})"""


def window_stats(ticks: str, window_specs: str = STANDARD_WINDOW_SPECS) -> str:
    return f"""(
        SELECT symbol, end_us AS us, window_label, count(*) AS ticks,
               avg(price) AS avg_price, {PRICE_STDDEV} AS std_price
        FROM {assign_windows(ticks, window_specs)} GROUP BY symbol, end_us, window_label)"""


def exact_scores(ticks: str, window_specs: str = STANDARD_WINDOW_SPECS) -> str:
    return f"""(
        SELECT symbol, us, window_label, max({Z}) AS zscore_price
        FROM {ticks} JOIN {window_stats(ticks, window_specs)} USING (symbol, us) GROUP BY ALL)"""


def json_object(text_expr: str) -> str:
    return (
        f"CASE WHEN try(json_type({text_expr})) = 'OBJECT' THEN {text_expr}::JSON END"
    )


def _json_text(json_expr: str) -> str:
    allowed_types = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type({json_expr}) IN {allowed_types} THEN ({json_expr}) ->> '$' END"


def _json_number(json_expr: str) -> str:
    return f"""
        CASE WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               OR (({json_expr}) ->> '$') IN ('NaN', 'Infinity', '-Infinity')
             THEN (({json_expr}) ->> '$')::DOUBLE END"""


def _parse_messages(topic: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?"
    return rf"""(
        SELECT *, {_json_text("doc -> 'symbol'")} AS symbol, doc ->> 'timestamp' AS stamp,
               CASE WHEN json_type(doc -> 'timestamp') IN ('BIGINT', 'UBIGINT')
                      THEN stamp::BIGINT * 1000000
                    WHEN regexp_full_match(stamp, '{timestamp_pattern}')
                      THEN epoch_us(try_cast(stamp AS TIMESTAMP))
                    WHEN regexp_full_match(stamp, '{timestamp_pattern}(Z|[+-]\d\d(:?\d\d)?)')
                      THEN epoch_us(try_cast(stamp AS TIMESTAMPTZ)) END AS us
        FROM (SELECT shard_id, msg_offset, epoch_us(appended_at) AS appended, payload,
                     {json_object("try(decode(payload))")} AS doc
              FROM {topic}))"""


def _explode_entries(topic: str, array_field: str, metrics: tuple[str, ...]) -> str:
    entry_field = "entry -> '{}'".format
    metric_columns = ", ".join(
        f"{_json_number(entry_field(name))} AS {name}" for name in metrics
    )
    return f"""(
        SELECT shard_id, msg_offset, entry_no::INT AS entry_no, appended, us, symbol,
               {_json_text(entry_field("window"))} AS window_label, {metric_columns},
               [appended, shard_id, msg_offset, entry_no] AS place
        FROM (SELECT *, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
              FROM (SELECT *, json_extract(doc, '$.{array_field}[*]') AS items
                    FROM {_parse_messages(topic)})))"""


_PRICE = _json_number("doc -> 'price'")
TICK_RECORDS = f"(SELECT *, {_PRICE} AS price FROM {_parse_messages('tick_messages')})"
LIVE_TICKS = f"""(
    SELECT shard_id, msg_offset, appended, symbol, price, us
    FROM {TICK_RECORDS} WHERE symbol IS NOT NULL AND us IS NOT NULL)"""
PRICED_LIVE_TICKS = f"(SELECT * FROM {LIVE_TICKS} WHERE isfinite(price))"

STATS_RECORDS = _parse_messages("stats_messages")
STATS_ENTRIES = _explode_entries(
    "stats_messages", "windows", ("avg_price", "std_price")
)
SCORE_RECORDS = _parse_messages("zscore_messages")
SCORE_ENTRIES = _explode_entries("zscore_messages", "zscores", ("zscore_price",))
HAS_KEY = "symbol IS NOT NULL AND us IS NOT NULL AND window_label IS NOT NULL"
IS_ROUTED = "window_label IN (SELECT window_label FROM score_routes)"

LAST_PUBLISHED = f"""(
    SELECT symbol, us, window_label, last(avg_price ORDER BY place) AS avg_price,
           last(std_price ORDER BY place) AS std_price, max(appended) AS published,
           count(DISTINCT (shard_id, msg_offset)) AS messages, count(*) AS entries
    FROM {STATS_ENTRIES} WHERE {HAS_KEY} GROUP BY ALL)"""
