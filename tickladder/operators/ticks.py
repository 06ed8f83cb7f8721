"""Filter and deduplicate ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions.numbers import is_finite
from tickladder.functions.times import (
    HOUR_S,
    floor_seconds,
    floor_time,
    format_iso_timestamp,
)
from tickladder.operators.ordering import collapse_runs
from tickladder.operators.skew import assign_ordered_blocks

POLLING_GRID_S = 0.1
TICK_COLUMNS = ("tick_id", "symbol", "ts", "price")
ARRIVAL_ORDER = ("received_at", "tick_id")
EVENT_ORDER = ("ts", "tick_id")


def has_symbol_and_timestamp() -> Column:
    return F.col("symbol").isNotNull() & F.col("ts").isNotNull()


def timed(rows: DataFrame) -> DataFrame:
    """Return rows with a non-null symbol and timestamp."""
    return rows.filter(has_symbol_and_timestamp())


def priced(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol, a timestamp and a finite price."""
    return timed(ticks).filter(is_finite("price"))


def filter_positive_prices(ticks: DataFrame) -> DataFrame:
    """Return valid ticks with a positive price, as required to compute returns."""
    return priced(ticks).filter(F.col("price") > 0)


def deduplicate_by_tick_id(ticks: DataFrame) -> DataFrame:
    """Drop duplicates from at-least-once writes. Assumes rows sharing a `tick_id` are identical.

    Unlike `dropDuplicates`, an aggregation gets a map-side combine in streaming queries too.
    """
    return ticks.groupBy(*TICK_COLUMNS).count().drop("count")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, with the key's row count in `copies`."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, with the key's row count in `copies`."""
    return _deduplicate_by_key(rows, keys, order, F.max)


def first_on_grid(ticks: DataFrame, step_s: float = POLLING_GRID_S) -> DataFrame:
    """Return the first tick received per symbol and time bucket of `step_s` seconds."""
    bucketed = timed(ticks).select(
        "symbol", floor_time("ts", step_s).alias("grid_ts"), *ARRIVAL_ORDER, "price"
    )
    return first_per_key(bucketed, ["symbol", "grid_ts"], ARRIVAL_ORDER).select(
        "symbol",
        "grid_ts",
        "tick_id",
        "price",
        "copies",
        format_iso_timestamp("grid_ts").alias("grid_text"),
    )


def drop_consecutive_duplicate_times(ticks: DataFrame) -> DataFrame:
    """Drop ticks with the same `ts` as the symbol's previous arrival; count them in `skipped`."""
    df = timed(ticks).select("symbol", *ARRIVAL_ORDER, "ts", "price")
    runs = collapse_runs(
        assign_ordered_blocks(
            df, ["symbol"], ARRIVAL_ORDER, floor_seconds("received_at", HOUR_S)
        ),
        keys=["symbol"],
        order=ARRIVAL_ORDER,
        values=["ts", "price"],
        continues=lambda previous, current: previous["ts"] == current["ts"],
        copies=F.col("copies"),
    )
    skipped = (F.col("length") - 1).alias("skipped")
    return runs.select("first.tick_id", "symbol", "first.ts", "first.price", skipped)


def ticks_from_events(events: DataFrame, step_s: int) -> DataFrame:
    """Convert metric events to ticks, keeping the first finite value per type and time bucket."""
    ticks = events.select(
        F.col("event_type").alias("symbol"),
        floor_time("ts", step_s).alias("ts"),
        F.col("ts").alias("event_ts"),
        "event_id",
        F.col("value").alias("price"),
    )
    deduped = first_per_key(
        priced(ticks), ["symbol", "ts"], ["event_ts", "event_id", "price"]
    )
    return deduped.select("symbol", "ts", "price")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_bad` verdict for each `tick_id` that has one."""
    labelled = reviews.filter(F.col("is_bad").isNotNull())
    verdicts = last_per_key(labelled, ["tick_id"], ["reviewed_at", "review_id"])
    return verdicts.select("tick_id", "is_bad")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_fn
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    selected_row = agg_fn(F.struct(*order, *value_columns)).alias("picked")
    aggregated = rows.groupBy(*keys).agg(selected_row, F.count("*").alias("copies"))
    return aggregated.select(*keys, "picked.*", "copies")
