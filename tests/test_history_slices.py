"""Price histories of large blocks are computed in slices and stay exact across slice boundaries."""

from statistics import mean

import pytest

from tests.support import assert_same_rows, make_df, make_tick_rows
from tickladder.functions.recurrences import range_statistics
from tickladder.ladder import Rung
from tickladder.operators import histories
from tickladder.session import session_overrides

TICK_COUNT = 70_000
LADDER = [Rung("30s", 30, 5), Rung("1h", 3600, 600)]


@pytest.fixture
def busy_block(spark, monkeypatch):
    """Return ten ticks per second, priced by ID. Processing them all at once raises MemoryError."""

    def bounded_range_statistics(prices, starts, ends):
        if starts.size >= TICK_COUNT:
            raise MemoryError(f"{starts.size} histories at once")
        return range_statistics(prices, starts, ends)

    monkeypatch.setattr(histories, "range_statistics", bounded_range_statistics)
    ids_with_duplicates = spark.range(TICK_COUNT).union(spark.range(0, TICK_COUNT, 7))
    return ids_with_duplicates.selectExpr(
        "id tick_id", "'A' symbol", "timestamp_millis(100 * id) ts", "double(id) price"
    )


def assert_means(result_df, get_window_end):
    table = result_df.orderBy("tick_id").toArrow()
    for rung_index, rung in enumerate(LADDER):
        ends = (get_window_end(tick_id, rung) for tick_id in range(TICK_COUNT))
        means = [
            (max(end - 10 * rung.length_s, 0) + end - 1) / 2 if end else None
            for end in ends
        ]
        assert table[f"avg_price_{rung_index}"].to_pylist() == pytest.approx(means)


def test_last_windows_on_large_block(busy_block):
    result_df = histories.with_last_windows(busy_block, LADDER)
    assert_means(
        result_df, lambda tick_id, rung: tick_id - tick_id % (10 * rung.slide_s)
    )


def test_trailing_windows_on_large_block(busy_block):
    assert_means(
        histories.with_trailing_windows(busy_block, LADDER), lambda tick_id, _: tick_id
    )


@pytest.mark.parametrize(
    "windows", [histories.with_trailing_windows, histories.with_last_windows]
)
def test_only_prices_within_lookback_are_buffered(spark, monkeypatch, windows):
    """Four hours at one tick per second form one block. Buffering half of it raises MemoryError."""
    tick_count = 4 * 3600

    def bounded_range_statistics(prices, starts, ends):
        buffer = prices if prices.base is None else prices.base
        if buffer.size >= tick_count // 2:
            raise MemoryError(f"{buffer.size} prices kept")
        return range_statistics(prices, starts, ends)

    monkeypatch.setattr(histories, "range_statistics", bounded_range_statistics)
    monkeypatch.setattr(histories, "_TICKS_PER_SLICE", 1000)
    ticks = spark.range(tick_count).selectExpr(
        "id tick_id", "'A' symbol", "timestamp_seconds(id) ts", "double(id) price"
    )
    assert windows(ticks, [Rung("1h", 3600, 60)]).count() == tick_count


def test_duplicates_and_tied_timestamps_can_span_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(histories, "_TICKS_PER_SLICE", 4)
    prices = [(7 * n % 50, float(n * n)) for n in range(150)]
    rows = make_tick_rows(prices, "A") + make_tick_rows(prices[:80], "a", first_id=150)

    def compute_trailing_mean(symbol, ts):
        window_rows = (row for row in rows if 0 < (ts - row[3]).total_seconds() <= 5)
        history = [row[2] for row in window_rows if row[1] == symbol]
        return mean(history) if history else None

    expected = [
        (tick_id, compute_trailing_mean(symbol, ts))
        for tick_id, symbol, _, ts, _ in rows
    ]
    ticks = make_df(spark, "price_ticks", rows + 6 * rows[::4])
    with session_overrides(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        result_df = histories.with_trailing_windows(ticks, [Rung("5s", 5, 1)])
        assert_same_rows(result_df.select("tick_id", "avg_price_0"), expected)
