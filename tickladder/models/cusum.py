"""Drift detection on scores, using a two-sided CUSUM that resets after each alarm.

Resets make every sum depend on all earlier scores, so a series is normally processed in one task.
A series too large for one task is split into blocks, each with a zero initial state. A block is
rerun whenever its initial state differs from the previous block's final state. The effect of the
initial state tends to fade, so all blocks usually converge in two passes. Under a steady drift they
don't: once the reruns have cost two full passes, only the first unconverged block of each series is
rerun per iteration. The result exactly matches a sequential run, at up to five times the cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickladder.functions.columns import named_struct
from tickladder.operators.moving_stats import SERIES_KEY
from tickladder.operators.scores import SCORE_SCHEMA, finite_scores
from tickladder.operators.skew import measure_groups, assign_range_blocks
from tickladder.operators.ticks import first_per_key
from tickladder.sinks.tables import Table
from tickladder.storage import checkpoint_reliably, new_workspace

_BLOCK_KEY = [*SERIES_KEY, "block"]
_STATES_SCHEMA = (
    "array<struct<ts timestamp, up double, down double, scores bigint, is_end boolean>>"
)
# Appending to an array copies it, so alarms are buffered per chunk of this many scores.
_CHUNK_SIZE = 1024


def detect_drift(
    stored_scores: DataFrame, slack: float = 0.5, threshold: float = 5.0
) -> DataFrame:
    """Return one row per alarm, with its CUSUM value and the score count since the last alarm."""
    group_sizes = measure_groups(stored_scores, SERIES_KEY)
    regular_df, hot_df = group_sizes.split(finite_scores(stored_scores))
    single_block_df = _with_zero_initial_state(regular_df).withColumn(
        "block", F.lit(0).cast("long")
    )
    states = _follow(single_block_df, slack, threshold)
    if hot_df is not None:
        blocks = assign_range_blocks(hot_df, [*SERIES_KEY, "ts"], group_sizes)
        initialised_blocks = blocks.join(
            _converge_initial_states(blocks, slack, threshold), _BLOCK_KEY
        )
        hot_states = _carry_counts_across_blocks(
            checkpoint_reliably(_follow(initialised_blocks, slack, threshold))
        )
        states = states.unionByName(hot_states.select(*states.columns))
    return states.filter(~F.col("is_end")).select(
        *SERIES_KEY,
        "ts",
        F.when(F.col("up") > threshold, "up").otherwise("down").alias("direction"),
        F.greatest("up", "down").alias("cusum"),
        "scores",
    )


def _with_zero_initial_state(scores: DataFrame) -> DataFrame:
    return scores.withColumns({"start_up": F.lit(0.0), "start_down": F.lit(0.0)})


def _follow(blocks: DataFrame, slack: float, threshold: float) -> DataFrame:
    """Run CUSUM per block, emitting the state at each alarm and at the end of the block.

    The `scores` column counts the scores processed since the block's previous output row.
    """
    zero = F.lit(0.0)
    zero_count = F.lit(0).cast("long")
    empty_states = F.array().cast(_STATES_SCHEMA)

    def append_state(
        emitted: Column, ts: Column, *sums: Column, is_end: bool
    ) -> Column:
        return F.concat(
            emitted, F.array(F.struct(ts, *sums, F.lit(is_end))).cast(_STATES_SCHEMA)
        )

    def update_state(state: Column, point: Column) -> Column:
        up = F.greatest(zero, state["up"] + point["zscore_price"] - slack)
        down = F.greatest(zero, state["down"] - point["zscore_price"] - slack)
        score_count = state["scores"] + 1
        alarms = append_state(
            state["found"], point["ts"], up, down, score_count, is_end=False
        )
        reset_state = named_struct(up=zero, down=zero, scores=zero_count, found=alarms)
        next_state = named_struct(
            up=up, down=down, scores=score_count, found=state["found"]
        )
        return F.when(F.greatest(up, down) > threshold, reset_state).otherwise(
            next_state
        )

    def process_chunk(state: Column, start_index: Column) -> Column:
        return F.aggregate(
            F.slice("points", start_index, _CHUNK_SIZE),
            state.withField("found", empty_states),
            update_state,
            lambda acc: acc.withField("found", F.concat(state["found"], acc["found"])),
        )

    def append_final_state(state: Column) -> Column:
        sums = (state[name] for name in ("up", "down", "scores"))
        return append_state(state["found"], F.lit(None), *sums, is_end=True)

    keys = [*_BLOCK_KEY, "start_up", "start_down"]
    points = F.sort_array(F.collect_list(F.struct("ts", "zscore_price"))).alias(
        "points"
    )
    initial_state = named_struct(
        up=F.col("start_up"),
        down=F.col("start_down"),
        scores=zero_count,
        found=empty_states,
    )
    chunk_starts = F.sequence(F.lit(1), F.size("points"), F.lit(_CHUNK_SIZE))
    states = F.aggregate(chunk_starts, initial_state, process_chunk, append_final_state)
    return blocks.groupBy(*keys).agg(points).select(*keys, F.inline(states))


def _converge_initial_states(
    blocks: DataFrame, slack: float, threshold: float
) -> DataFrame:
    """Iterate until the blocks' initial states converge, reading only the blocks being rerun."""
    spark = blocks.sparkSession
    staging_table = Table(
        new_workspace(spark, "cusum"), f"{SCORE_SCHEMA}, block bigint", ["block"]
    )
    staging_table.replace(blocks)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("block")
    final_states = checkpoint_reliably(
        _follow(_with_zero_initial_state(blocks), slack, threshold).filter("is_end")
    )
    rerun_budget = 2 * final_states.count()
    while True:
        stale_blocks = (
            final_states.withColumns(
                {
                    name: F.lag(name, 1, 0.0).over(series_window)
                    for name in ("up", "down")
                }
            )
            .filter(
                (F.col("up") != F.col("start_up"))
                | (F.col("down") != F.col("start_down"))
            )
            .select(
                *_BLOCK_KEY,
                F.col("up").alias("start_up"),
                F.col("down").alias("start_down"),
            )
        )
        if rerun_budget > 0:
            rerun_budget -= stale_blocks.count()
        if rerun_budget <= 0:
            stale_blocks = first_per_key(stale_blocks, SERIES_KEY, ["block"])
        if not (block_ids := stale_blocks.agg(F.collect_set("block")).first()[0]):
            return final_states.select(*_BLOCK_KEY, "start_up", "start_down")
        rerun_df = staging_table.read(spark, F.col("block").isin(block_ids)).join(
            stale_blocks, _BLOCK_KEY
        )
        updated_states = _follow(rerun_df, slack, threshold).filter("is_end")
        final_states = checkpoint_reliably(
            final_states.join(stale_blocks, _BLOCK_KEY, "left_anti").unionByName(
                updated_states
            )
        )


def _carry_counts_across_blocks(states: DataFrame) -> DataFrame:
    """Carry the score count since the last alarm in earlier blocks into a block's first alarm."""
    is_end = F.col("is_end")
    blocks = states.groupBy(*_BLOCK_KEY).agg(
        F.min(F.when(~is_end, F.col("ts"))).alias("first_alarm"),
        F.max(F.when(is_end, F.col("scores"))).alias("tail"),
    )
    preceding_window = Window.partitionBy(*SERIES_KEY).orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "tails", F.coalesce(F.sum("tail").over(preceding_window), F.lit(0))
    )
    already_counted = F.max(
        F.when(F.col("first_alarm").isNotNull(), F.col("tails"))
    ).over(preceding_window)
    pending_df = blocks.withColumn(
        "pending", F.col("tails") - F.coalesce(already_counted, F.lit(0))
    )
    carryover = F.when(F.col("ts") == F.col("first_alarm"), F.col("pending")).otherwise(
        0
    )
    return states.join(pending_df, _BLOCK_KEY).withColumn(
        "scores", F.col("scores") + carryover
    )
