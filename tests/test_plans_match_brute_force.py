"""Tests for plans with no SQL equivalent, using sequential Python references and error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tests import brute_force
from tests.brute_force import floor_timestamp, group_rows
from tests.support import assert_same_rows, read_rows, collect_sorted_rows
from tickladder.models.garch import fit_garch
from tickladder.plans import anomalies, inputs, market, models, monitoring

SEQUENTIAL_PLANS = {
    anomalies.ewma_zscore: brute_force.ewma_zscores,
    anomalies.cusum_shifts: brute_force.drift_alarms,
    anomalies.multivariate_outliers: brute_force.unusual_combinations,
    market.sigma_clipped_stats: brute_force.clipped_stats,
    models.price_level_segments: brute_force.steady_segments,
}
SKEW_AWARE_PLANS = [
    anomalies.ewma_zscore,
    anomalies.cusum_shifts,
    market.sigma_clipped_stats,
    models.price_level_segments,
]
APPROXIMATE_PLANS = [
    monitoring.approx_delay_quantiles,
    monitoring.approx_distinct_instants,
    anomalies.approx_score_thresholds,
    market.approx_price_bands,
    models.garch_volatility_fit,
]


def parametrize_plans(plans):
    return pytest.mark.parametrize("plan", plans, ids=lambda plan: plan.__name__)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, probabilities, rank_error):
    values = sorted(values)
    rank_tolerance = rank_error * len(values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank, "an estimate must be one of the values"
        assert (
            min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        )


@parametrize_plans(SEQUENTIAL_PLANS)
def test_matches_sequential_reference(spark, folder, plan):
    expected = SEQUENTIAL_PLANS[plan](folder)
    assert expected
    assert_same_rows(plan(spark, folder), expected, tolerance=1e-6)


@parametrize_plans(SKEW_AWARE_PLANS)
def test_matches_sequential_reference_with_skewed_groups(
    spark, odd_dir, tiny_groups, plan
):
    assert_same_rows(
        plan(spark, odd_dir), SEQUENTIAL_PLANS[plan](odd_dir), tolerance=1e-6
    )


@parametrize_plans([*SEQUENTIAL_PLANS, *APPROXIMATE_PLANS])
def test_empty_tables_produce_no_rows(spark, empty_dir, plan):
    assert collect_sorted_rows(plan(spark, empty_dir)) == []


def test_delay_quantiles(spark, folder):
    ticks = [tick for tick in read_rows(folder, "price_ticks") if tick["ts"]]
    ticks_by_hour = group_rows(
        ticks, lambda tick: floor_timestamp(tick["received_at"], 3600)
    )
    result = collect_sorted_rows(monitoring.approx_delay_quantiles(spark, folder))
    assert sorted(row[0] for row in result) == sorted(ticks_by_hour)
    for hour, count, late_count, max_delay, *estimates in result:
        delays = [
            (t["received_at"] - t["ts"]) // timedelta(microseconds=1)
            for t in ticks_by_hour[hour]
        ]
        assert (count, late_count, max_delay) == (
            len(delays),
            sum(d > 1e7 for d in delays),
            max(delays),
        )
        assert_quantiles(estimates, delays, [0.5, 0.99, 0.999], rank_error=0.0002)


def test_score_thresholds(spark, folder):
    series = brute_force.score_series(folder)
    result = collect_sorted_rows(anomalies.approx_score_thresholds(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(series)
    for symbol, label, count, *estimates in result:
        abs_scores = [abs(score) for score in series[symbol, label].values()]
        assert count == len(abs_scores)
        assert_quantiles(estimates, abs_scores, [0.5, 0.95, 0.99], rank_error=0.001)


def test_price_bands(spark, folder):
    windowed_ticks = (
        (
            tick["symbol"],
            floor_timestamp(tick["ts"], 600) + timedelta(seconds=offset_s),
            tick["price"],
        )
        for tick in brute_force.read_priced_ticks(folder)
        for offset_s in range(600, 3601, 600)
    )
    windows = group_rows(windowed_ticks, lambda row: row[:2])
    result = collect_sorted_rows(market.approx_price_bands(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(windows)
    for symbol, end, count, *estimates in result:
        prices = [price for *_, price in windows[symbol, end]]
        assert count == len(prices)
        assert_quantiles(estimates, prices, [0.05, 0.5, 0.95], rank_error=0.01)


def test_approx_distinct_counts(spark, folder):
    bucketed_ticks = (
        (resolution, floor_timestamp(tick["ts"], length_s), tick["symbol"], tick["ts"])
        for tick in brute_force.read_keyed_rows(folder)
        for resolution, length_s in [("1h", 3600), ("1d", 86_400)]
    )
    periods = group_rows(bucketed_ticks, lambda row: row[:2])
    result = collect_sorted_rows(monitoring.approx_distinct_instants(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(periods)
    for resolution, start, count, distinct_symbols, distinct_keys in result:
        period_rows = periods[resolution, start]
        assert count == len(period_rows)
        assert distinct_symbols == pytest.approx(
            len({row[2] for row in period_rows}), rel=0.05, abs=2
        )
        assert distinct_keys == pytest.approx(len(set(period_rows)), rel=0.05, abs=2)


def test_garch_fit_maximizes_likelihood_over_grid(spark, folder):
    series = brute_force.minute_returns(folder)
    result = collect_sorted_rows(models.garch_volatility_fit(spark, folder))
    assert sorted(row[0] for row in result) == sorted(
        symbol
        for symbol, returns in series.items()
        if len(returns) >= 10 and any(returns)
    )
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for symbol, minutes, variance, alpha, beta, likelihood in result:
        returns = series[symbol]
        assert minutes == len(returns)
        assert variance == pytest.approx(
            sum(r * r for r in returns) / minutes, rel=1e-9, abs=0
        )
        assert likelihood == pytest.approx(
            brute_force.garch_likelihood(returns, alpha, beta)
        )
        max_likelihood = max(
            brute_force.garch_likelihood(returns, *point) for point in grid
        )
        assert likelihood == pytest.approx(max_likelihood)


def test_garch_fit_is_independent_of_block_size(spark, odd_dir):
    ticks = inputs.ticks(spark, odd_dir)
    assert_same_rows(fit_garch(ticks, block_s=420), fit_garch(ticks))
