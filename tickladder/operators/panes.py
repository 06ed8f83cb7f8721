"""Pre-aggregate ticks into panes, the short time intervals that sliding windows are built from.

A tick belongs to about 37 windows of the standard ladder. To avoid replicating it that often, ticks
are aggregated per rung into panes aligned with the window boundaries, and only those few rows are
exploded to windows. The input is read once, regardless of the number of rungs.

Each pane also aggregates its quotes: the ticks whose timestamp equals the pane start. These are
scored against the window that ends at that timestamp.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickladder.functions import moments
from tickladder.functions.pane_arrays import PANE_SCHEMA, iter_chunks, summarize_panes
from tickladder.functions.times import HOUR_S, floor_seconds, floor_to
from tickladder.functions.windows import (
    WINDOW_PARAMS,
    explode_rungs,
    first_window_end,
    last_window_end,
    rung_columns,
)
from tickladder.ladder import Ladder, common_pane_s
from tickladder.operators.reach import replicate_to_blocks
from tickladder.operators.skew import repartition_for_compute
from tickladder.operators.ticks import timed

# Number of ticks that a streaming task aggregates at a time.
_TICKS_PER_CHUNK = 100_000
# Block length in batch mode, as a multiple of the longest window.
_WINDOWS_PER_BLOCK = 6


def explode_panes_to_windows(
    ticks: DataFrame,
    ladder: Ladder,
    with_quotes: bool = False,
    mark: Column | None = None,
) -> DataFrame:
    """Explode each `rung`'s pane summaries to one row per enclosing window, whose end is `ts`.

    If `with_quotes` is set, a pane with quotes is also assigned to the window that ends at the pane
    start, with `inside` false. In batch mode, `marked` and `marked_quote` indicate whether any of the
    pane's ticks or quotes matches `mark`. In streaming, the window end inherits the watermark,
    as it does in `pyspark.sql.functions.window`.
    """
    ticks = timed(ticks)
    if ticks.isStreaming:
        panes = _aggregate_partial_panes(ticks, ladder, with_quotes)
    else:
        panes = _aggregate_full_panes(
            ticks, ladder, F.lit(False) if mark is None else mark
        )
    pane = F.col("pane")
    earliest_s = (
        pane - F.col("quotes").isNotNull().cast("long") if with_quotes else pane
    )
    window_ends = F.sequence(
        first_window_end(earliest_s), last_window_end(pane), "slide_s"
    )
    panes_with_params = panes.select("*", *rung_columns(ladder, *WINDOW_PARAMS))
    return panes_with_params.withColumn("end", F.explode_outer(window_ends)).select(
        *panes.columns,
        F.timestamp_seconds("end").alias("ts", metadata=ticks.schema["ts"].metadata),
        (pane < F.col("end")).alias("inside"),
    )


def group_by_window(panes: DataFrame) -> GroupedData:
    """Group the output of `explode_panes_to_windows` by window. Needs no shuffle in batch mode."""
    keys = ["ts", "rung", "symbol"]
    if panes.isStreaming:
        return panes.groupBy(*keys)
    ends_in_block = floor_to(F.unix_seconds("ts"), F.col("block_s")) == F.col("block")
    return panes.filter(ends_in_block).groupBy(*keys, "block")


def merge_quotes(condition: Column) -> list[Column]:
    """Return aggregates that merge the quotes of the rows matching `condition`."""
    reducers = {
        "quotes": F.sum,
        "low_price": F.min,
        "high_price": F.max,
        "marked_quote": F.max,
    }
    return [
        reducer(F.when(condition, F.col(name))).alias(name)
        for name, reducer in reducers.items()
    ]


def _aggregate_full_panes(ticks: DataFrame, ladder: Ladder, mark: Column) -> DataFrame:
    """Aggregate each rung's panes, partitioned by symbol and time `block`, including lookback panes.

    Each block therefore holds every pane its windows need, and its pane count is bounded regardless
    of tick volume. Spark prunes the aggregates that a caller doesn't use.
    """
    price = F.col("price")
    pane = F.col("pane")
    any_marked = F.max("marked").alias("marked")
    quote_cols = {
        "quotes": F.lit(1),
        "low_price": price,
        "high_price": price,
        "marked_quote": mark,
    }
    is_pane_start = F.col("ts") == F.timestamp_seconds(pane)
    base_panes = (
        ticks.withColumns(
            {"pane": floor_seconds("ts", common_pane_s(ladder)), "marked": mark}
        )
        .withColumns(quote_cols)
        .groupBy("pane", "symbol")
        .agg(*moments.summarize("price"), *merge_quotes(is_pane_start), any_marked)
    )
    lookback_s = max((rung.length_s for rung in ladder), default=0)
    block_s = max(_WINDOWS_PER_BLOCK * lookback_s, HOUR_S)
    blocks = replicate_to_blocks(
        base_panes.withColumn("ts", F.timestamp_seconds(pane)), lookback_s, block_s
    )
    rung_pane = floor_to(pane, F.col("pane_s"))
    return (
        repartition_for_compute(blocks, "block", "symbol")
        # Sort by time for CPU cache locality: adjacent panes update the same windows.
        .sortWithinPartitions("symbol", "pane")
        .select("*", explode_rungs(ladder))
        .filter(last_window_end(pane) >= F.col("block"))
        .withColumns({"pane": rung_pane, "opens": pane == rung_pane})
        .groupBy("pane", "rung", "block", "symbol")
        .agg(*moments.merge(), *merge_quotes(F.col("opens")), any_marked)
        .withColumn("block_s", F.lit(block_s))
    )


def _aggregate_partial_panes(
    ticks: DataFrame, ladder: Ladder, with_quotes: bool
) -> DataFrame:
    """Pre-aggregate panes within each task, so one pane may produce several partial aggregates.

    A streaming `groupBy` would be stateful, and would drop a pane's late ticks while the longer
    windows that contain it are still open.
    """
    pane_widths = [rung.pane_s for rung in ladder]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _TICKS_PER_CHUNK):
            yield from summarize_panes(chunk, pane_widths, with_quotes)

    projected_df = ticks.select("symbol", F.unix_micros("ts").alias("micros"), "price")
    partial_panes = projected_df.mapInArrow(summarize_partition, PANE_SCHEMA)
    # The maximum from `summarize_panes` ignores NaN, whereas Spark orders NaN above all numbers.
    high = F.when(F.isnan("mean"), F.col("mean")).otherwise(F.col("high"))
    quote_cols = {
        "quotes": F.col("ticks"),
        "low_price": F.col("low"),
        "high_price": high,
    }
    return partial_panes.withColumns(
        {
            "high": high,
            **{
                name: F.when(F.col("opens"), value)
                for name, value in quote_cols.items()
            },
            **dict.fromkeys(("marked", "marked_quote"), F.lit(False)),
        }
    )
