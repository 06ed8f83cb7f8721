"""Order-dependent operators that avoid sorting all of a key's rows in one task.

`Window.partitionBy("symbol")` would send the busiest symbol's entire history to one task. These
operators expect a `block` column that splits each key's ordered rows into contiguous ranges. They
process all blocks in parallel, then merge the results using only one or two rows per block. Only
identical rows may tie in `order`, and keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickladder.functions.columns import named_struct

# An aggregate function that can merge its own partial results: F.sum, F.min or F.max.
Reducer = Callable[[str], Column]
# Whether the second of two adjacent rows continues the run of the first; null if either is null.
RunPredicate = Callable[[Column, Column], Column]


def neighbour_pairs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Pair consecutive rows as the structs `before` and `after`, null-padded at each key's ends."""
    row = F.struct(*order, *values)
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    in_block_pairs = df.select(
        *keys, F.lag(row).over(block_window).alias("before"), row.alias("after")
    )

    block_bounds = df.groupBy(*keys, "block").agg(
        F.min(row).alias("first"), F.max(row).alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    bounds_with_neighbours = block_bounds.withColumns(
        {
            "previous": F.lag("last").over(key_window),
            "next": F.lead("first").over(key_window),
        }
    )
    start_pair = named_struct(before=F.col("previous"), after=F.col("first"))
    end_pair = named_struct(before=F.col("last"), after=F.col("next"))
    boundary_pairs = F.when(F.isnull("next"), F.array(start_pair, end_pair)).otherwise(
        F.array(start_pair)
    )
    cross_block_pairs = bounds_with_neighbours.select(*keys, F.inline(boundary_pairs))
    return in_block_pairs.filter(F.col("before").isNotNull()).unionByName(
        cross_block_pairs
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reducers: Mapping[str, Reducer],
) -> DataFrame:
    """Add `running_<name>`, the cumulative aggregate per key, for each column in `reducers`."""
    block_totals = df.groupBy(*keys, "block").agg(*_build_aggregates(reducers))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = (
        reducer(name).over(preceding_blocks).alias(f"running_{name}")
        for name, reducer in reducers.items()
    )
    prefix_totals = block_totals.select(*keys, "block", *prefix_cols)
    running_window = _cumulative_window(
        Window.partitionBy(*keys, "block").orderBy(*order)
    )
    combiners = {
        F.sum: lambda a, b: F.coalesce(a + b, a, b),
        F.min: F.least,
        F.max: F.greatest,
    }
    return df.join(prefix_totals, [*keys, "block"], "left").withColumns(
        {
            f"running_{name}": combiners[reducer](
                F.col(f"running_{name}"), reducer(name).over(running_window)
            )
            for name, reducer in reducers.items()
        }
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    continues: RunPredicate,
    copies: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of adjacent rows that satisfy `continues(before, after)`.

    Each run has its `first` and `last` row as structs of `order` and `values`, and a `length`: the
    number of distinct rows, or the sum of `copies` if given.
    """
    block_runs = _find_runs_in_blocks(df, keys, order, values, continues, copies)
    reducers = {"first": F.min, "last": F.max, "length": F.sum}
    is_at_boundary = F.col("opens_block") | F.col("closes_block")
    key_window = Window.partitionBy(*keys).orderBy("first")
    continues_previous = F.col("opens_block") & continues(
        F.col("before"), F.col("first")
    )
    merged_runs = (
        block_runs.filter(is_at_boundary)
        .withColumn("before", F.lag("last").over(key_window))
        .withColumn(
            "run",
            F.count_if(_is_not_true(continues_previous)).over(
                _cumulative_window(key_window)
            ),
        )
        .groupBy(*keys, "run")
        .agg(*_build_aggregates(reducers))
    )
    return (
        block_runs.filter(~is_at_boundary)
        .select(*keys, *reducers)
        .unionByName(merged_runs.drop("run"))
    )


def _find_runs_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    continues: RunPredicate,
    copies: Column | None,
) -> DataFrame:
    """Find the runs within each block by pairing their start and end rows."""
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    row, prev_row, next_row, is_run_end = map(F.col, ("row", "before", "after", "ends"))
    row_weight, running_count = (
        (F.lit(1), F.dense_rank()) if copies is None else (copies, F.sum(copies))
    )
    run_end = F.struct(row, F.col("through"), next_row.isNull().alias("closes_block"))
    return (
        df.withColumn("row", F.struct(*order, *values))
        .withColumns(
            {
                "before": F.lag(row).over(block_window),
                "after": F.lead(row).over(block_window),
                "through": running_count.over(_cumulative_window(block_window)).cast(
                    "long"
                ),
            }
        )
        .withColumn("starts", _is_not_true(continues(prev_row, row)))
        .withColumn("ends", _is_not_true(continues(row, next_row)))
        .filter(F.col("starts") | is_run_end)
        .withColumns(
            {
                "opens_block": prev_row.isNull(),
                "passed": F.col("through") - row_weight,
                "end": run_end,
            }
        )
        .withColumn(
            "end",
            F.when(is_run_end, F.col("end")).otherwise(
                F.lead("end").over(block_window)
            ),
        )
        .filter("starts")
        .select(
            *keys,
            row.alias("first"),
            F.col("end.row").alias("last"),
            (F.col("end.through") - F.col("passed")).alias("length"),
            "opens_block",
            "end.closes_block",
        )
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _cumulative_window(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _build_aggregates(reducers: Mapping[str, Reducer]) -> list[Column]:
    return [reducer(name).alias(name) for name, reducer in reducers.items()]
