"""Block-partitioned operators match the sequential result regardless of block boundaries."""

import random
import statistics
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from tickladder.functions.recurrences import range_statistics
from tickladder.operators.medians import compute_medians
from tickladder.operators.ordering import (
    collapse_runs,
    neighbour_pairs,
    with_running_totals,
)
from tickladder.operators.skew import (
    measure_groups,
    assign_ordered_blocks,
    split_hot_groups,
)

_RNG = random.Random(3)
SERIES = {
    "busy": [_RNG.choice([1, 1, 1, 1, 2, 7]) for _ in range(120)],
    "constant": [5] * 50,
    "lone": [9],
}


@pytest.fixture
def rows(spark):
    records = [
        (key, n, value)
        for key, values in SERIES.items()
        for n, value in enumerate(values)
    ]
    return spark.createDataFrame(records, "key string, n int, value int")


@pytest.fixture(params=[1, 7, 1000])
def blocks(request, rows):
    return rows.withColumn("block", F.floor(F.col("n") / request.param))


def test_neighbour_pairs(blocks):
    pairs = neighbour_pairs(blocks, ["key"], ["n"], ["value"]).select(
        "key", "before.n", "after.n"
    )
    expected = [
        (key, *pair)
        for key, values in SERIES.items()
        for pair in pairwise([None, *range(len(values)), None])
    ]
    assert_same_rows(pairs, expected)


def test_running_totals(blocks):
    totals = with_running_totals(blocks, ["key"], ["n"], {"value": F.sum})
    expected = [
        (key, *row) for key in SERIES for row in enumerate(accumulate(SERIES[key]))
    ]
    assert_same_rows(totals.select("key", "n", "running_value"), expected)


@pytest.mark.parametrize("count_copies", [False, True])
def test_collapse_runs(blocks, count_copies):
    runs = collapse_runs(
        blocks.union(blocks),
        keys=["key"],
        order=["n"],
        values=["value"],
        continues=lambda before, after: before["value"] == after["value"],
        copies=F.lit(1) if count_copies else None,
    )
    expected = []
    for key, values in SERIES.items():
        for _, run in groupby(range(len(values)), values.__getitem__):
            run = list(run)
            expected.append(
                (key, run[0], run[-1], len(run) * (2 if count_copies else 1))
            )
    assert_same_rows(runs.select("key", "first.n", "last.n", "length"), expected)


def test_only_large_groups_are_hot(rows, tiny_groups):
    regular_df, hot_df = split_hot_groups(rows, ["key"])
    assert collect_sorted_rows(regular_df.groupBy("key").count()) == [("lone", 1)]
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [
        ("busy", 120),
        ("constant", 50),
    ]


def test_hot_block_is_split_by_size_and_duplicates_are_counted(rows, tiny_groups):
    duplicates = rows.filter("n = 0").withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), 500))
    )
    blocks_df = assign_ordered_blocks(
        rows.union(duplicates.drop("copy")), ["key"], ["n"], F.lit(0)
    )
    sizes = collect_sorted_rows(
        blocks_df.groupBy("key", "block").agg(F.count("*"), F.sum("copies"))
    )
    assert max(size for *_, size, _ in sizes) <= 40
    assert sum(total for *_, total in sizes) == 171 + 1500


def test_medians_of_hot_and_regular_groups(rows, tiny_groups):
    expected = [
        (key, float(statistics.median(values))) for key, values in SERIES.items()
    ]
    assert_same_rows(
        compute_medians(rows, "value", measure_groups(rows, ["key"])), expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=70), st.data())
def test_range_statistics(prices, data):
    start = data.draw(st.integers(0, len(prices) - 1))
    end = data.draw(st.integers(start + 1, len(prices)))
    bounds = np.array([start, start]), np.array([end, start])
    (mean, empty_range_mean), (stddev, _) = range_statistics(np.array(prices), *bounds)
    sample = prices[start:end]
    assert np.isnan(empty_range_mean)
    assert mean == pytest.approx(statistics.mean(sample), abs=1e-8)
    assert stddev == pytest.approx(
        statistics.stdev(sample) if end - start > 1 else 0, abs=1e-8
    )
