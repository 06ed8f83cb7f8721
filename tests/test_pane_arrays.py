"""Tests that rolling up narrower panes matches aggregating each pane directly from its ticks."""

import random
import statistics
from collections import defaultdict
from itertools import islice

import pyarrow as pa
import pytest

from tests.support import INF, NAN
from tickladder.functions.pane_arrays import iter_chunks, summarize_panes
from tickladder.functions.times import MICROS

TICK_SCHEMA = pa.schema(
    {"symbol": pa.string(), "micros": pa.int64(), "price": pa.float64()}
)


def compute_pane_summaries(ticks, widths, with_quotes=False):
    table = pa.Table.from_pylist(
        [dict(zip(TICK_SCHEMA.names, tick)) for tick in ticks], TICK_SCHEMA
    )
    batches = summarize_panes(table, widths, with_quotes)
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert len({row[:4] for row in rows}) == len(rows)
    return {row[:4]: row[4:] for row in rows}


def expected_summary(prices):
    non_null = [price for price in prices if price is not None]
    if not non_null:
        return (len(prices), 0, None, None, None, None)
    m2 = statistics.pvariance(non_null) * len(non_null)
    return (
        len(prices),
        len(non_null),
        statistics.mean(non_null),
        m2,
        min(non_null),
        max(non_null),
    )


@pytest.mark.parametrize("with_quotes", [False, True])
def test_summaries_are_accurate_for_large_low_variance_prices_around_epoch(with_quotes):
    rng, widths = random.Random(3), [10, 15, 60]
    ticks = [
        (
            rng.choice(["A", "a", ""]),
            rng.randrange(-300, 300) * MICROS // 2,
            rng.choice([None, 1e6 + rng.gauss(0, 0.01)]),
        )
        for _ in range(900)
    ]
    prices_by_pane = defaultdict(list)
    for symbol, micros, price in ticks:
        for width_index, width in enumerate(widths):
            pane_index, remainder = divmod(micros, width * MICROS)
            prices_by_pane[
                symbol, width_index, pane_index * width, with_quotes and remainder == 0
            ].append(price)
    expected = {
        key: pytest.approx(expected_summary(prices))
        for key, prices in prices_by_pane.items()
    }
    assert compute_pane_summaries(ticks, widths, with_quotes) == expected


@pytest.mark.parametrize(
    ("prices", "mean"),
    [
        ([1.0, INF], INF),
        ([INF, None, -INF], NAN),
        ([NAN, 2.0], NAN),
        ([None, 1e200], 1e200),
    ],
)
def test_extreme_prices_propagate_to_merged_pane(prices, mean):
    ticks = [("A", second * MICROS, price) for second, price in enumerate(prices)]
    assert compute_pane_summaries(ticks, [1, 10])["A", 1, 0, False][2] == pytest.approx(
        mean, nan_ok=True
    )


def test_empty_ticks_or_widths_produce_no_panes():
    assert (
        compute_pane_summaries([], [5])
        == compute_pane_summaries([("A", 0, 1.0)], [])
        == {}
    )


@pytest.mark.parametrize(
    ("batches", "expected"),
    [([25], [10, 10, 5]), ([3, 0, 4, 13], [10, 10]), ([0], []), ([], [])],
)
def test_chunk_size_is_independent_of_input_batch_sizes(batches, expected):
    numbers = iter(range(sum(batches)))
    record_batches = (
        pa.record_batch({"n": pa.array(islice(numbers, n), pa.int64())})
        for n in batches
    )
    chunks = [chunk["n"].to_pylist() for chunk in iter_chunks(record_batches, 10)]
    assert list(map(len, chunks)) == expected
    assert sum(chunks, []) == list(range(sum(batches)))
