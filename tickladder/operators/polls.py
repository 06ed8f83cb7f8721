"""Convert raw ticker service responses into ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions import json_values
from tickladder.functions.columns import named_struct, with_columns_evaluated_once
from tickladder.functions.json_values import PLAIN_NUMBER, PLAIN_STRING
from tickladder.functions.numbers import is_finite
from tickladder.functions.times import floor_to_poll_interval
from tickladder.operators.messages import encode_ticks
from tickladder.operators.ordering import neighbour_pairs
from tickladder.operators.skew import assign_id_blocks


def check_polls(polls: DataFrame) -> DataFrame:
    """Add `symbol`, `price` and `ts` to each poll, plus a rejection `reason` if it is invalid."""
    parsed = with_columns_evaluated_once(polls, message=_parse_quote(F.col("body")))
    tick_ts = floor_to_poll_interval("fetched_at", F.col("poll_ms"))
    timestamped = parsed.select("*", "message.*", tick_ts.alias("ts"))
    return timestamped.withColumn("reason", _reject_reason()).drop("message")


def deduplicate_valid_polls(checked_polls: DataFrame) -> DataFrame:
    """Return valid polls, dropping those with the same `ts` as the collector's previous valid poll.

    Only consecutive duplicates are dropped; a timestamp that reappears later is emitted again.
    """
    keys = ["collector_id"]
    values = ["symbol", "price", "ts"]
    valid = checked_polls.filter(F.col("reason").isNull()).select(
        *keys, "poll_id", *values
    )
    pairs = neighbour_pairs(
        assign_id_blocks(valid, keys, "poll_id"), keys, ["poll_id"], values
    )
    is_new = F.isnull("before") | (F.col("after.ts") != F.col("before.ts"))
    return pairs.filter(is_new).select("collector_id", "after.*")


def tick_messages(ticks: DataFrame) -> DataFrame:
    """Encode polled ticks. Folder topics use `collector_id` as shard and `poll_id` as offset."""
    column_mapping = {"collector_id": "shard_id", "poll_id": "msg_offset"}
    return encode_ticks(ticks.withColumnsRenamed(column_mapping))


def _parse_quote(body: Column) -> Column:
    """Parse `symbol` and `price` from a response body; null unless it is a single JSON object."""

    def validate_fields(fields: Column) -> Column:
        symbol = json_values.as_string(
            fields["symbol"], json_values.get_json_field(body, "symbol")
        )
        return named_struct(symbol=symbol, price=json_values.to_number(fields["price"]))

    def cast_fields(fields: dict[str, Column]) -> Column:
        return named_struct(
            symbol=fields["symbol"], price=fields["price"].try_cast("double")
        )

    layout = {"symbol": PLAIN_STRING, "price": f'"{PLAIN_NUMBER}"'}
    return F.coalesce(
        json_values.parse_fixed_layout_object(body, layout, cast_fields),
        json_values.parse_strict_object(
            body, "symbol string, price string", validate_fields
        ),
    )


def _reject_reason() -> Column:
    return (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") >= 400, "http_error")
        .when(F.col("ts").isNull(), "no_grid")
        .when(F.col("message").isNull(), "malformed")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("price").isNull(), "no_price")
        .when(~is_finite("price"), "not_finite")
    )
