"""Encode and decode the JSON messages that the jobs exchange: ticks, moving statistics and z-scores.

    {"symbol": "A", "price": 100.5, "timestamp": "2025-03-01T00:00:05.100Z"}
    {"timestamp": ..., "symbol": "A", "windows": [{"window": "1m", "avg_price": 9, "std_price": 2}]}
    {"timestamp": ..., "symbol": "A", "zscores": [{"window": "1m", "zscore_price": 1.2}]}

Decoding never fails and keeps every field it can parse. It supports batch and streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions import json_values
from tickladder.functions.columns import (
    evaluate_once,
    named_struct,
    with_columns_evaluated_once,
)
from tickladder.functions.json_values import (
    PLAIN_TIMESTAMP,
    PLAIN_NUMBER,
    PLAIN_STRING,
    get_json_field,
)
from tickladder.functions.numbers import is_finite
from tickladder.functions.times import format_iso_timestamp

# Sort keys for records in log append order, and for the entries within them.
RECORD_ORDER = ("appended_at", "shard_id", "msg_offset")
ENTRY_ORDER = (*RECORD_ORDER, "entry_no")
STATS_METRICS = ("avg_price", "std_price")

# Matches a canonical tick message with an ASCII symbol and a valid date other than February 29.
_TIMESTAMPED_TICK_PATTERN = (
    r'\A\{"symbol": ?"[\x20\x21\x23-\x5b\x5d-\x7e]*+", ?'
    rf'"price": ?{PLAIN_NUMBER}, ?"timestamp": ?"[12]\d\d\d-'
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
    r'T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6}+)?+Z"\}\z'
)


def decode_ticks(records: DataFrame) -> DataFrame:
    """Add `symbol`, `price` and `ts` to log records, and a rejection `reason` to invalid ones."""
    reason = (
        F.when(payload_bytes() == 0, "empty")
        .when(~F.col("readable"), "malformed")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("price").isNull(), "no_price")
        .when(~is_finite("price"), "not_finite")
    )
    text = _payload_text()
    message = F.coalesce(
        _parse_canonical_tick(text),
        _parse_json_message(text, "price", "double", ["price"]),
    )
    return (
        _with_message(records, message, "price")
        .withColumn("reason", reason)
        .drop("readable")
    )


def rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the quarantine columns of the decoded records that have a rejection `reason`."""
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        *RECORD_ORDER, "payload", "reason"
    )


def doubtful_ticks(records: DataFrame) -> DataFrame:
    """Decode only the records that may lack a symbol or timestamp, using a regex prefilter."""
    matches_pattern = F.col("payload").cast("string").rlike(_TIMESTAMPED_TICK_PATTERN)
    return decode_ticks(records.filter(~matches_pattern.eqNullSafe(True)))


def with_rejected_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out the payload of rows without a rejection `reason`, so they are cheap to cache."""
    return decoded_df.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def payload_bytes() -> Column:
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")


def stats_entries(
    records: DataFrame, keep_empty: bool = False, figures: Sequence[str] = STATS_METRICS
) -> DataFrame:
    """Explode statistics messages into one row per window entry. See `score_entries`."""
    return _unnest(
        _decode_nested(records, "windows", figures), "windows", figures, keep_empty
    )


def decode_stats(records: DataFrame) -> DataFrame:
    """Add `symbol`, `ts` and the array `windows` to log records."""
    return _decode_nested(records, "windows", STATS_METRICS)


def decode_scores(records: DataFrame) -> DataFrame:
    """Add `symbol`, `ts` and the array `zscores` to log records."""
    return _decode_nested(records, "zscores", ["zscore_price"])


def score_entries(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode z-score messages into one row per entry, with `entry_no` from 1 to `entries`.

    With `keep_empty`, a record without entries yields one row with `entry_no` 0; `readable`
    indicates whether its payload was a JSON object.
    """
    return _unnest(decode_scores(records), "zscores", ["zscore_price"], keep_empty)


def encode_ticks(ticks: DataFrame) -> DataFrame:
    return _with_payload(
        ticks, "symbol", "price", format_iso_timestamp("ts").alias("timestamp")
    )


def encode_stats(nested_df: DataFrame) -> DataFrame:
    return _with_payload(
        nested_df, format_iso_timestamp("ts").alias("timestamp"), "symbol", "windows"
    )


def encode_scores(nested_df: DataFrame) -> DataFrame:
    return _with_payload(
        nested_df, format_iso_timestamp("ts").alias("timestamp"), "symbol", "zscores"
    )


def nest_stats(stats: DataFrame, figures: Sequence[str] = STATS_METRICS) -> DataFrame:
    """Return one row per symbol and window end, with its `windows` sorted by label."""
    return _nest(stats, "windows", figures)


def nest_scores(scores: DataFrame) -> DataFrame:
    """Return one row per symbol and timestamp, with its `zscores` sorted by label."""
    return _nest(scores, "zscores", ["zscore_price"])


def _nest(df: DataFrame, array_col: str, numeric_fields: Sequence[str]) -> DataFrame:
    """Collect entries into a sorted array, dropping rows without a label.

    Labels in `df` must be unique per symbol and timestamp.
    """
    label = F.col("window_label")
    entry = F.when(label.isNotNull(), F.struct(label.alias("window"), *numeric_fields))
    nested_df = df.groupBy("ts", "symbol").agg(
        F.sort_array(F.collect_list(entry)).alias(array_col)
    )
    return nested_df.filter(F.size(array_col) > 0)


def _unnest(
    nested_df: DataFrame,
    array_col: str,
    numeric_fields: Sequence[str],
    keep_empty: bool,
) -> DataFrame:
    explode = F.posexplode_outer if keep_empty else F.posexplode
    counted_df = nested_df.withColumn("entries", F.array_size(array_col))
    return counted_df.select("*", explode(array_col).alias("index", "entry")).select(
        *(name for name in counted_df.columns if name != array_col),
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("entry_no"),
        F.col("entry.window").alias("window_label"),
        *(f"entry.{name}" for name in numeric_fields),
    )


def _parse_canonical_tick(text: Column) -> Column:
    """Parse a tick in the canonical layout that collectors write; return null for anything else."""

    def cast_fields(fields: dict[str, Column]) -> Column:
        ts = fields["timestamp"].try_cast("timestamp")
        price = fields["price"].try_cast("double")
        return named_struct(symbol=fields["symbol"], ts=ts, body=price)

    layout = {
        "symbol": PLAIN_STRING,
        "price": PLAIN_NUMBER,
        "timestamp": PLAIN_TIMESTAMP,
    }
    return json_values.parse_fixed_layout_object(text, layout, cast_fields)


def _parse_json_message(
    raw_text: Column,
    body_key: str,
    body_type: str,
    numeric_fields: Sequence[str],
    repair_body: Callable[[Column, Column], Column] = lambda body, text: body,
) -> Column:
    """Parse any complete JSON object into `symbol`, `ts` and `body` (the value of `body_key`)."""

    def parse_object(text: Column) -> Column:
        schema = f"symbol string, timestamp string, {body_key} {body_type}"
        return json_values.parse_strict_object(
            text, schema, lambda parsed: validate_fields(parsed, text)
        )

    def validate_fields(parsed: Column, text: Column) -> Column:
        timestamp_text = json_values.as_timestamp_text(
            parsed["timestamp"], get_json_field(text, "timestamp")
        )
        symbol = get_json_field(json_values.quote_numbers(text), "symbol")
        return named_struct(
            symbol=json_values.as_string(parsed["symbol"], symbol),
            ts=evaluate_once(timestamp_text, json_values.to_instant),
            body=repair_body(parsed[body_key], text),
        )

    return evaluate_once(
        json_values.nullify_nonstandard_infinities(raw_text, numeric_fields),
        parse_object,
    )


def _with_message(records: DataFrame, message: Column, body_name: str) -> DataFrame:
    return with_columns_evaluated_once(records, message=message).select(
        *records.columns,
        F.col("message").isNotNull().alias("readable"),
        "message.symbol",
        "message.ts",
        F.col("message.body").alias(body_name),
    )


def _decode_nested(
    records: DataFrame, array_col: str, numeric_fields: Sequence[str]
) -> DataFrame:
    entry_type = f"struct<window string, {', '.join(f'{name} double' for name in numeric_fields)}>"

    def parse_entry(element: Column, quoted_element: Column) -> Column:
        entry = F.from_json(F.to_json(element), entry_type)
        label = F.try_variant_get(quoted_element, "$.window", "variant")
        return entry.withField("window", json_values.as_string(entry["window"], label))

    def repair_entries(entries: Column, text: Column) -> Column:
        # Spark returns null for the whole array if any element is not an object.
        may_have_non_string_label = F.exists(
            entries, lambda e: json_values.may_be_non_string(e["window"])
        )
        texts = text, json_values.quote_numbers(text)
        reparsed_entries = F.zip_with(
            *(get_json_field(t, array_col, "array<variant>") for t in texts),
            parse_entry,
        )
        return F.when(
            entries.isNull() | may_have_non_string_label, reparsed_entries
        ).otherwise(entries)

    message = _parse_json_message(
        _payload_text(),
        array_col,
        f"array<{entry_type}>",
        numeric_fields,
        repair_entries,
    )
    return _with_message(records, message, array_col)


def _payload_text() -> Column:
    return F.try_validate_utf8(F.col("payload").cast("string"))


def _with_payload(df: DataFrame, *fields: Column | str) -> DataFrame:
    """Serialise `fields` to a JSON `payload`. Nulls are omitted; NaN and infinities are quoted."""
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return df.withColumn("payload", text.cast("binary"))
