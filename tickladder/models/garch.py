"""GARCH(1,1) with variance targeting, fitted to each symbol's minute returns by grid search.

With x = r^2 / v - 1, a return's variance is v * (1 + alpha * g), where g is the sum of the earlier
x, decayed by beta. The sum is linear, so it can be propagated across weekly blocks using one
summary per block. The blocks' log-likelihoods are then computed in parallel and summed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickladder.functions.recurrences import decayed_sums
from tickladder.functions.times import DAY_S, floor_seconds
from tickladder.operators.bars import minute_returns
from tickladder.operators.skew import repartition_for_compute
from tickladder.storage import checkpoint_reliably

_BLOCK_KEY = ["symbol", "block"]


def fit_garch(
    ticks: DataFrame,
    grid_steps: int = 20,
    min_returns: int = 10,
    block_s: int = 7 * DAY_S,
) -> DataFrame:
    """Maximise the likelihood over a grid of step 1 / `grid_steps`, subject to alpha + beta < 1."""
    squared_returns = minute_returns(ticks).select(
        "symbol", "ts", F.pow("log_return", 2).alias("square")
    )
    squared_returns = checkpoint_reliably(squared_returns)
    symbol_stats = (
        squared_returns.groupBy("symbol")
        .agg(F.count("*").alias("minutes"), F.avg("square").alias("long_run_variance"))
        .filter((F.col("minutes") >= min_returns) & (F.col("long_run_variance") > 0))
    )
    shocks = squared_returns.join(symbol_stats, "symbol").select(
        "symbol",
        floor_seconds("ts", block_s).alias("block"),
        "ts",
        (F.col("square") / F.col("long_run_variance") - 1).alias("shock"),
    )
    grid = np.arange(grid_steps) / grid_steps
    best_params = (
        _compute_block_losses(shocks, _compute_initial_sums(shocks, grid), grid)
        .groupBy("symbol", "alpha", "beta")
        .agg(F.sum("loss").alias("loss"))
        .groupBy("symbol")
        .agg(F.min(F.struct("loss", "alpha", "beta")).alias("best"))
    )
    log_likelihood = -0.5 * (
        F.col("minutes") * F.log("long_run_variance") + F.col("best.loss")
    )
    return symbol_stats.join(best_params, "symbol").select(
        *symbol_stats.columns,
        "best.alpha",
        "best.beta",
        log_likelihood.alias("log_likelihood")
    )


def _compute_initial_sums(shocks: DataFrame, grid: np.ndarray) -> DataFrame:
    """Compute the decayed `sums` of all shocks before each block, one per beta in the grid."""
    age = F.row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy(F.desc("ts"))) - 1
    block_sums = [
        F.sum(F.pow(F.lit(beta), "age") * F.col("shock")) for beta in grid.tolist()
    ]
    summaries = (
        shocks.withColumn("age", age)
        .groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("length"), F.array(*block_sums).alias("sums"))
    )

    def propagate_sums(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        decays = grid ** blocks["length"].to_numpy()[:, None]
        sums = decayed_sums(
            np.array(blocks["sums"].to_pylist()), decays, np.zeros_like(grid)
        )
        return blocks.select(_BLOCK_KEY).append_column("sums", pa.array(list(sums)))

    schema = "symbol string, block bigint, sums array<double>"
    return (
        repartition_for_compute(summaries, "symbol")
        .groupBy("symbol")
        .applyInArrow(propagate_sums, schema)
    )


def _compute_block_losses(
    shocks: DataFrame, initial_sums: DataFrame, grid: np.ndarray
) -> DataFrame:
    """Compute the loss, the sum of ln(h / v) + r^2 / h, for each block and grid point."""
    indices = np.arange(len(grid))
    alpha_idx, beta_idx = np.nonzero(indices[:, None] + indices < len(grid))

    def compute_losses(block: pa.Table, initial_state: pa.Table) -> pa.Table:
        shock = block.sort_by("ts")["shock"].to_numpy()
        sums = decayed_sums(shock, grid, np.array(initial_state["sums"][0].as_py()))
        variance_ratio = 1 + grid[alpha_idx] * sums[:, beta_idx]
        return pa.table(
            {
                "symbol": pa.repeat(initial_state["symbol"][0], len(alpha_idx)),
                "alpha": grid[alpha_idx],
                "beta": grid[beta_idx],
                "loss": (
                    np.log(variance_ratio) + (1 + shock[:, None]) / variance_ratio
                ).sum(axis=0),
            }
        )

    grouped_shocks, grouped_sums = (
        repartition_for_compute(df, *_BLOCK_KEY).groupBy(*_BLOCK_KEY)
        for df in (shocks, initial_sums)
    )
    cogrouped = grouped_shocks.cogroup(grouped_sums)
    return cogrouped.applyInArrow(
        compute_losses, "symbol string, alpha double, beta double, loss double"
    )
