"""Z-scores based on an exponentially weighted moving average (EWMA) and variance.

The state after a block of n ticks is a mixture of the previous state, with weight (1 - w)^n, and
the block's own weighted mean and variance. Blocks are therefore summarised in parallel, the
summaries are scanned to get each block's exact initial state, and blocks are scored in parallel.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickladder.functions.numbers import zscore
from tickladder.functions.recurrences import compute_ewma
from tickladder.functions.times import HOUR_S, floor_seconds
from tickladder.operators.skew import (
    assign_ordered_blocks,
    repartition_for_compute,
    repartition_by_row_count,
)
from tickladder.operators.ticks import EVENT_ORDER, priced

_BLOCK_KEY = ["symbol", "block"]
_BLOCK_S = 6 * HOUR_S


def ewma_zscores(ticks: DataFrame, weight: float = 0.05) -> DataFrame:
    """Return each tick's z-score against the previous EWMA state, and the updated EWMA price."""
    priced_df = priced(ticks).select("symbol", *EVENT_ORDER, "price")
    blocks = assign_ordered_blocks(
        priced_df, ["symbol"], EVENT_ORDER, floor_seconds("ts", _BLOCK_S)
    )
    blocks = repartition_by_row_count(
        blocks.drop("copies"), priced_df.count(), *_BLOCK_KEY
    ).distinct()

    def compute_block_ewma(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in EVENT_ORDER])
        prices = block["price"].to_numpy()
        means = compute_ewma(prices, weight, block["mean"][0].as_py())
        variance_terms = (1 - weight) * (prices - means[:-1]) ** 2
        variances = compute_ewma(variance_terms, weight, block["variance"][0].as_py())
        tick_cols = {name: block[name] for name in ("tick_id", "symbol", "ts", "price")}
        return pa.table(
            tick_cols
            | {"mean": means[:-1], "variance": variances[:-1], "after": means[1:]}
        )

    ewma_df = (
        blocks.join(
            _compute_initial_states(blocks, weight).hint("shuffle_hash"), _BLOCK_KEY
        )
        .withColumn("ts", F.unix_micros("ts"))
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(
            compute_block_ewma,
            "tick_id bigint, symbol string, ts bigint, price double, "
            "mean double, variance double, after double",
        )
        .withColumn("ts", F.timestamp_micros("ts"))
    )
    score = zscore(F.col("price"), F.col("mean"), F.sqrt("variance"))
    return ewma_df.select(
        "tick_id",
        "symbol",
        "ts",
        score.alias("zscore_price"),
        F.col("after").alias("ewma_price"),
    )


def _compute_initial_states(blocks: DataFrame, weight: float) -> DataFrame:
    """Compute the `mean` and `variance` at the start of each block."""

    def propagate_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("block")
        mean = summaries["first_price"][0].as_py()
        variance = 0.0
        states = []
        for summary in summaries.to_pylist():
            state = {"mean": mean, "variance": variance}
            states.append({name: summary[name] for name in _BLOCK_KEY} | state)
            decay = summary["decay"]
            delta = summary["mean"] - mean
            variance = decay * variance + (1 - decay) * (
                summary["variance"] + decay * delta * delta
            )
            mean = summary["mean"] - decay * delta
        return pa.Table.from_pylist(states)

    schema = "symbol string, block bigint, mean double, variance double"
    summaries = repartition_for_compute(_summarise_blocks(blocks, weight), "symbol")
    return summaries.groupBy("symbol").applyInArrow(propagate_states, schema)


def _summarise_blocks(blocks: DataFrame, weight: float) -> DataFrame:
    """Compute each block's decay factor, first price, and weighted mean and variance.

    Sums are centred on the last price, which weighs most, to avoid catastrophic cancellation.
    """
    newest_first = Window.partitionBy(*_BLOCK_KEY).orderBy(*map(F.desc, EVENT_ORDER))
    ranked_df = blocks.withColumns(
        {
            "age": F.row_number().over(newest_first) - 1,
            "last": F.first("price").over(newest_first),
        }
    )
    tick_weight = F.pow(F.lit(1 - weight), "age")
    offset = F.col("price") - F.col("last")
    mean_offset = F.sum(tick_weight * offset) / F.sum(tick_weight)
    return ranked_df.groupBy(*_BLOCK_KEY, "last").agg(
        F.pow(F.lit(1 - weight), F.count("*")).alias("decay"),
        F.max_by("price", "age").alias("first_price"),
        (F.col("last") + mean_offset).alias("mean"),
        (
            F.sum(tick_weight * offset * offset) / F.sum(tick_weight) - mean_offset**2
        ).alias("variance"),
    )
