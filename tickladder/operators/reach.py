"""Bounded per-symbol lookbacks without a range join.

Rows are bucketed into time blocks and replicated to any later block whose lookback includes them,
so each (symbol, block) partition can be sorted and scanned independently.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickladder.functions.times import floor_seconds, add_seconds


def replicate_to_blocks(df: DataFrame, lookback_s: int, block_s: int) -> DataFrame:
    """Replicate each row to every `block` within `lookback_s` seconds after its `ts`.

    `at_home` is true for the copy in the block that contains `ts`.
    """
    start = floor_seconds("ts", block_s)
    end = floor_seconds(add_seconds("ts", lookback_s), block_s)
    blocks = F.sequence(start, end, F.lit(block_s).cast("long"))
    return df.withColumn("block", F.explode(blocks)).withColumn(
        "at_home", F.col("block") == start
    )


def block_time_window() -> WindowSpec:
    """Return a time-ordered window spec over each (symbol, block) from `replicate_to_blocks`."""
    return Window.partitionBy("symbol", "block").orderBy(F.unix_micros("ts"))
