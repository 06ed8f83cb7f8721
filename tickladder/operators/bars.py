"""Minute bars, closes and returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.functions.times import DAY_S, MINUTE_S, floor_time, add_seconds
from tickladder.operators.reach import block_time_window, replicate_to_blocks
from tickladder.operators.ticks import EVENT_ORDER, filter_positive_prices


def minute_bars(ticks: DataFrame, order: Sequence[str]) -> DataFrame:
    """Aggregate priced ticks, batch or streaming, into OHLC bars per symbol and minute."""
    sortable_tick = F.struct(*order, "price")
    bars = ticks.groupBy("symbol", F.window("ts", "1 minute")).agg(
        F.count("*").alias("ticks"),
        F.min(sortable_tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sortable_tick)["price"].alias("close_price"),
    )
    return bars.select(
        "symbol", F.col("window.start").alias("minute_start"), *bars.columns[2:]
    )


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return the last positive price per symbol and minute, with `ts` set to the minute's start."""
    ticks_by_minute = filter_positive_prices(ticks).groupBy(
        "symbol", floor_time("ts", MINUTE_S).alias("minute")
    )
    closes = ticks_by_minute.agg(
        F.max(F.struct(*EVENT_ORDER, "price"))["price"].alias("close")
    )
    return closes.withColumnRenamed("minute", "ts")


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Return `close`, `previous_close` and `log_return` where the previous minute has a close."""
    is_consecutive = add_seconds(
        F.lag("ts").over(block_time_window()), MINUTE_S
    ) == F.col("ts")
    return (
        replicate_to_blocks(minute_closes(ticks), MINUTE_S, DAY_S)
        .withColumn(
            "previous_close",
            F.when(is_consecutive, F.lag("close").over(block_time_window())),
        )
        .filter(F.col("at_home") & F.col("previous_close").isNotNull())
        .withColumn("log_return", F.log(F.col("close") / F.col("previous_close")))
        .drop("block", "at_home")
    )
