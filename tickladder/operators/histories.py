"""Enrich each tick with lookback statistics of its symbol, for each rung of a ladder.

Rung i adds the columns `avg_price_<i>` and `std_price_<i>`; the mean of an empty lookback window is
null. Ticks are deduplicated, and only those with a finite price are included.

Each block (a few hours of one symbol) that is small enough is processed in one task after a single
shuffle; a sliding window frame would rescan an hour of ticks for every tick. Spark does the sort,
so Python only buffers the timestamps and prices still within the lookback. Hot blocks get the same
statistics from pane summaries, which distributes the work across many tasks.
"""

from collections.abc import Callable
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickladder.functions import moments
from tickladder.functions.recurrences import range_statistics
from tickladder.functions.sorted_batches import (
    Batches,
    group_batches,
    rebatch,
    deduplicate_consecutive,
)
from tickladder.functions.times import MICROS, floor_seconds, floor_time, add_seconds
from tickladder.functions.windows import slide_for_label
from tickladder.ladder import Ladder, Rung, common_pane_s
from tickladder.operators.moving_stats import moving_stats, window_summaries
from tickladder.operators.reach import replicate_to_blocks
from tickladder.operators.skew import (
    measure_groups,
    assign_ordered_blocks,
    skew_join,
    repartition_by_row_count,
)
from tickladder.operators.ticks import TICK_COLUMNS, priced
from tickladder.storage import checkpoint_reliably

# Block length, as a multiple of the lookback replicated from the previous block.
_LOOKBACKS_PER_BLOCK = 4
# Number of ticks read and emitted at a time within a block.
_TICKS_PER_SLICE = 65_536
_BLOCK_KEY = ["symbol", "block"]
_PANE_KEY = ["symbol", "pane"]
_PANE_BLOCK_KEY = [*_PANE_KEY, "block"]

# Maps tick timestamps to the exclusive ends of their lookback windows, in epoch microseconds.
HistoryEnds = Callable[[np.ndarray], np.ndarray]


def with_last_windows(
    ticks: DataFrame, ladder: Ladder, wanted: Column | bool = True
) -> DataFrame:
    """Add the statistics of each rung's latest window ending at or before the tick.

    Ticks that do not match `wanted` contribute to the statistics but are not returned.
    """
    slides = _micros_per_rung([rung.slide_s for rung in ladder])
    phases = _micros_per_rung([rung.offset_s + rung.length_s for rung in ladder])

    def get_latest_window_ends(micros: np.ndarray) -> np.ndarray:
        return micros - (micros - phases) % slides

    lookback_s = max(rung.length_s + rung.slide_s for rung in ladder)
    return _with_histories(
        ticks, ladder, lookback_s, get_latest_window_ends, _join_last_windows, wanted
    )


def with_trailing_windows(ticks: DataFrame, ladder: Ladder) -> DataFrame:
    """Add the statistics of each rung's trailing window, which ends at the tick (exclusive)."""
    lookback_s = max(rung.length_s for rung in ladder)
    return _with_histories(
        ticks, ladder, lookback_s, lambda micros: micros, _join_trailing_windows
    )


def _with_histories(
    ticks: DataFrame,
    ladder: Ladder,
    lookback_s: int,
    get_window_ends: HistoryEnds,
    join_histories: Callable[[DataFrame, Ladder], DataFrame],
    wanted: Column | bool = True,
) -> DataFrame:
    blocks = replicate_to_blocks(
        priced(ticks), lookback_s, _LOOKBACKS_PER_BLOCK * lookback_s
    ).select(*TICK_COLUMNS, "block", (F.col("at_home") & wanted).alias("at_home"))
    block_sizes = measure_groups(blocks, _BLOCK_KEY)
    regular_df, hot_df = block_sizes.split(blocks)
    regular_df = repartition_by_row_count(regular_df, block_sizes.total, *_BLOCK_KEY)
    result = _compute_histories_in_blocks(
        regular_df, ladder, lookback_s, get_window_ends
    )
    if hot_df is None:
        return result
    hot_ticks = checkpoint_reliably(
        hot_df.groupBy(*TICK_COLUMNS).agg(F.max("at_home").alias("at_home"))
    )
    return result.unionByName(
        join_histories(hot_ticks, ladder).filter("at_home").select(*result.columns)
    )


def _compute_histories_in_blocks(
    blocks: DataFrame, ladder: Ladder, lookback_s: int, get_window_ends: HistoryEnds
) -> DataFrame:
    lengths = _micros_per_rung([rung.length_s for rung in ladder])
    lookback_micros = lookback_s * MICROS
    stat_names = [
        f"{name}_{i}" for name in ("avg_price", "std_price") for i in range(len(ladder))
    ]

    def compute_stats(
        prices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        start_idx, end_idx = starts[0], ends[-1]
        return range_statistics(
            prices[start_idx:end_idx], starts - start_idx, ends - start_idx
        )

    def append_stats(
        batch: pa.RecordBatch, times: np.ndarray, prices: np.ndarray
    ) -> pa.RecordBatch:
        ends = get_window_ends(batch["ts"].to_numpy())
        bounds = (
            np.searchsorted(times, boundary) for boundary in (ends - lengths, ends)
        )
        rung_bounds = zip(*np.broadcast_arrays(*bounds))
        means, stddevs = zip(
            *(compute_stats(prices, *indices) for indices in rung_bounds)
        )
        stat_arrays = [
            pa.array(values, mask=np.isnan(values)) for values in (*means, *stddevs)
        ]
        return pa.record_batch(
            batch.columns + stat_arrays, [*TICK_COLUMNS, *stat_names]
        )

    def process_partition(batches: Batches) -> Batches:
        for block in group_batches(batches, _BLOCK_KEY):
            times, prices = np.empty(0, np.int64), np.empty(0)
            for ticks in rebatch(
                deduplicate_consecutive(block, "tick_id"), _TICKS_PER_SLICE
            ):
                start_idx = np.searchsorted(
                    times, ticks["ts"][0].as_py() - lookback_micros
                )
                times = np.concatenate([times[start_idx:], ticks["ts"]])
                prices = np.concatenate([prices[start_idx:], ticks["price"]])
                output_ticks = ticks.select(TICK_COLUMNS).filter(ticks["at_home"])
                if len(output_ticks):
                    yield append_stats(output_ticks, times, prices)

    schema = "tick_id bigint, symbol string, ts bigint, price double"
    return (
        blocks.withColumn("ts", F.unix_micros("ts"))
        .sortWithinPartitions(*_BLOCK_KEY, "ts", "tick_id")
        .mapInArrow(
            process_partition,
            ", ".join([schema, *(f"{name} double" for name in stat_names)]),
        )
        .withColumn("ts", F.timestamp_micros("ts"))
    )


def _join_last_windows(ticks: DataFrame, ladder: Ladder) -> DataFrame:
    """Explode each window to the panes of the slide after its end, then join to ticks by pane."""
    pane_s = common_pane_s(ladder)
    end = F.unix_seconds("ts")
    target_panes = F.sequence(
        end, end + slide_for_label(F.col("window_label"), ladder) - 1, F.lit(pane_s)
    )
    stat_cols = [
        _value_for_rung(rung, F.col(name)).alias(f"{name}_{i}")
        for i, rung in enumerate(ladder)
        for name in ("avg_price", "std_price")
    ]
    windows = moving_stats(ticks, ladder).withColumn("pane", F.explode(target_panes))
    keyed_ticks = ticks.withColumn("pane", floor_seconds("ts", pane_s))
    join_keys = ["symbol", "pane"]
    return skew_join(
        keyed_ticks, windows.groupBy(*join_keys).agg(*stat_cols), join_keys, "left"
    )


def _join_trailing_windows(ticks: DataFrame, ladder: Ladder) -> DataFrame:
    """Join trailing window statistics to ticks, using a pane size that divides all window lengths.

    A window merges its first pane's suffix, the full panes between, and the current pane's prefix.
    """
    pane_s = gcd(*(rung.length_s for rung in ladder))
    partial_panes = _summarise_prefixes_and_suffixes(ticks, ladder, pane_s)
    full_panes = _summarise_full_panes(ticks, ladder, pane_s)
    summaries = {
        f"summary_{i}": moments.merge_structs(
            F.get("tails", i), F.get("middles", i), F.col("head")
        )
        for i in range(len(ladder))
    }
    stat_cols = [
        stat_fn(F.col(summary).getField).alias(f"{name}_{i}")
        for i, summary in enumerate(summaries)
        for name, stat_fn in [
            ("avg_price", moments.average),
            ("std_price", moments.deviation),
        ]
    ]
    summaries_by_ts = skew_join(
        partial_panes, full_panes, ["symbol", "pane"], "left"
    ).withColumns(summaries)
    return ticks.join(
        summaries_by_ts.select("symbol", "ts", *stat_cols), ["symbol", "ts"]
    )


def _summarise_prefixes_and_suffixes(
    ticks: DataFrame, ladder: Ladder, pane_s: int
) -> DataFrame:
    """Compute each timestamp's pane prefix (`head`) and per-rung pane suffixes (`tails`).

    Hot panes are split into blocks.
    """
    summaries_by_ts = ticks.groupBy("symbol", "ts").agg(*moments.summarize("price"))
    summaries_by_ts = _running_summaries(assign_pane_blocks(summaries_by_ts, pane_s))

    # Shift each suffix forward by every window length, then backfill: each timestamp takes the
    # nearest suffix at or after it.
    shift, part = F.col("shift_s"), F.col("part")
    shifts = sorted({0, *(rung.length_s for rung in ladder)})
    shifted_df = summaries_by_ts.withColumn("shift_s", F.explode(F.lit(shifts))).select(
        "symbol",
        shift,
        add_seconds("ts", shift).alias("ts"),
        F.when(shift == 0, F.col("head")).otherwise(F.col("tail")).alias("part"),
    )
    blocks = assign_pane_blocks(shifted_df, pane_s)
    suffix_filters = {
        f"tail_{i}": shift == rung.length_s for i, rung in enumerate(ladder)
    }
    first_suffixes = (
        F.min_by(part, F.when(cond, F.col("ts"))).alias(name)
        for name, cond in suffix_filters.items()
    )
    later_blocks = _preceding_rows_window(_PANE_KEY, F.desc("block"))
    backfill_df = blocks.groupBy(*_PANE_BLOCK_KEY).agg(*first_suffixes)
    backfill_df = backfill_df.withColumns(
        {name: F.last(name, True).over(later_blocks) for name in suffix_filters}
    )
    later_rows = _preceding_rows_window(_PANE_BLOCK_KEY, F.desc("ts"), shift.desc())
    suffixes = (
        F.coalesce(F.last(F.when(cond, part), True).over(later_rows), name)
        for name, cond in suffix_filters.items()
    )
    return (
        blocks.join(backfill_df, _PANE_BLOCK_KEY)
        .withColumn("tails", F.array(*suffixes))
        .filter(shift == 0)
        .select(*_PANE_KEY, "ts", part.alias("head"), "tails")
    )


def assign_pane_blocks(df: DataFrame, pane_s: int) -> DataFrame:
    """Assign each row a `pane` and a `block`, a contiguous time range in it that fits one task."""
    keyed_df = checkpoint_reliably(df.withColumn("pane", floor_time("ts", pane_s)))
    return assign_ordered_blocks(keyed_df, _PANE_KEY, ["ts"], F.lit(0))


def _running_summaries(blocks: DataFrame) -> DataFrame:
    """Summarise each timestamp's exclusive pane prefix (`head`) and inclusive suffix (`tail`)."""

    def merge_preceding(keys: list[str], order: Column) -> Column:
        return F.struct(
            *moments.merge(
                over=lambda agg: agg.over(_preceding_rows_window(keys, order))
            )
        )

    cross_block_cols = {
        "earlier": merge_preceding(_PANE_KEY, F.asc("block")),
        "later": merge_preceding(_PANE_KEY, F.desc("block")),
    }
    block_summaries = (
        blocks.groupBy(*_PANE_BLOCK_KEY)
        .agg(*moments.merge())
        .withColumns(cross_block_cols)
    )
    in_block_cols = {
        "before": merge_preceding(_PANE_BLOCK_KEY, F.asc("ts")),
        "after": merge_preceding(_PANE_BLOCK_KEY, F.desc("ts")),
    }
    partials = blocks.join(
        block_summaries.select(*_PANE_BLOCK_KEY, *cross_block_cols), _PANE_BLOCK_KEY
    ).withColumns(in_block_cols)
    return partials.select(
        "symbol",
        "ts",
        moments.merge_structs(F.col("earlier"), F.col("before")).alias("head"),
        moments.merge_structs(
            F.struct(*moments.FIELDS), F.col("after"), F.col("later")
        ).alias("tail"),
    )


def _preceding_rows_window(keys: list[str], *order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _summarise_full_panes(ticks: DataFrame, ladder: Ladder, pane_s: int) -> DataFrame:
    """Compute `middles`: per pane and rung, a summary of the previous `length_s - pane_s` seconds."""
    shortened_ladder = [
        Rung(r.label, r.length_s - pane_s, pane_s)
        for r in ladder
        if r.length_s > pane_s
    ]
    rung_summaries = [
        _value_for_rung(rung, F.struct(*moments.FIELDS)) for rung in ladder
    ]
    panes = window_summaries(ticks, shortened_ladder).groupBy(
        "symbol", F.col("ts").alias("pane")
    )
    return panes.agg(F.array(*rung_summaries).alias("middles"))


def _value_for_rung(rung: Rung, value: Column) -> Column:
    """Return an aggregate that selects `value` from a group's single row with the rung's label."""
    return F.max(F.when(F.col("window_label") == rung.label, value))


def _micros_per_rung(seconds: list[int]) -> np.ndarray:
    return np.array(seconds)[:, None] * MICROS
