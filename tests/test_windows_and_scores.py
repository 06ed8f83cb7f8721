"""Tests for window and z-score semantics, using inputs that can be verified by hand."""

import random
import statistics
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_rows
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    make_tick_df,
)
from tickladder.analytics.tick_scores import (
    compute_asof_zscores,
    compute_trailing_zscores,
)
from tickladder.ladder import STANDARD_LADDER, Rung, common_pane_s, scale_windows
from tickladder.operators.moving_stats import moving_stats, read_ladder
from tickladder.operators.scores import (
    score_against_published_nested,
    score_against_published,
    score_ticks,
)
from tickladder.operators.ticks import priced
from tickladder.plans import inputs

TEN_SECOND_LADDER = [Rung("10s", 10, 10)]


@pytest.mark.parametrize(("length_s", "slide_s"), [(5, 10), (60, 0), (-60, -10)])
def test_rung_rejects_invalid_slide(length_s, slide_s):
    with pytest.raises(ValueError, match="slide"):
        Rung("odd", length_s, slide_s)


def test_pane_widths_are_derived_from_window_definitions():
    assert [rung.pane_s for rung in STANDARD_LADDER] == [5, 10, 50, 60, 300, 600]
    assert common_pane_s(scale_windows(STANDARD_LADDER, 60)) == 300


def test_read_ladder_applies_default_slide_and_logs_invalid_rungs(spark, caplog):
    rungs = make_df(spark, "ladder_rungs", [("2m", 120, None), ("short", 5, None)])
    assert read_ladder(rungs) == (Rung("2m", 120, 10),)
    assert "'short'" in caplog.text


@pytest.mark.parametrize("rung", [STANDARD_LADDER[3], Rung("7m", 420, 63, offset_s=14)])
def test_pane_aggregation_matches_spark_sliding_windows(spark, odd_dir, rung):
    ticks = priced(inputs.ticks(spark, odd_dir))
    durations = (
        f"{seconds} seconds" for seconds in (rung.length_s, rung.slide_s, rung.offset_s)
    )
    expected = ticks.groupBy("symbol", F.window("ts", *durations)["end"]).agg(
        F.count("*"), F.avg("price"), F.coalesce(F.stddev("price"), F.lit(0.0))
    )
    assert_same_rows(moving_stats(ticks, [rung]).drop("window_label"), expected)


@pytest.mark.parametrize(("seconds", "quarter_hours"), [(7.1, 8), (67.1, 7)])
def test_window_count_per_tick(spark, seconds, quarter_hours):
    label_counts = Counter(
        row[2]
        for row in collect_sorted_rows(
            moving_stats(make_tick_df(spark, [(seconds, 1.0)]))
        )
    )
    assert label_counts == {
        "30s": 6,
        "1m": 6,
        "5m": 6,
        "15m": quarter_hours,
        "30m": 6,
        "1h": 6,
    }


def test_window_stats_edge_cases(spark):
    # (prices, expected mean, expected standard deviation) for each window.
    windows = [
        ([4.0], 4.0, 0.0),
        ([None, None], None, 0.0),
        ([None, 4.0], 4.0, 0.0),
        ([0.1] * 7, 0.1, 0.0),
        ([NAN], NAN, 0.0),
        ([1.0, NAN], NAN, NAN),
        ([1.0, INF], INF, NAN),
        ([1.0, 3.0], 2.0, 2**0.5),
    ]
    ticks, expected = [], []
    for start, (prices, *stats) in zip(count(step=10), windows):
        ticks += enumerate(prices, start)
        expected.append(("A", timestamp_at(start + 10), "10s", len(prices), *stats))
    assert_same_rows(
        moving_stats(make_tick_df(spark, ticks), TEN_SECOND_LADDER), expected, 1e-15
    )


def test_stddev_is_numerically_stable_for_large_prices(spark):
    rng = random.Random(1)
    ticks = [(rng.uniform(0, 3599), 1e7 + rng.gauss(0, 0.001)) for _ in range(2000)]
    hourly_stats = moving_stats(make_tick_df(spark, ticks)).filter(
        "window_label = '1h' and ticks = 2000"
    )
    assert hourly_stats.first().std_price == pytest.approx(
        statistics.stdev(p for _, p in ticks), rel=1e-5
    )


def test_spike_outside_window_does_not_affect_trailing_zscores(spark):
    baseline_ticks = [(100 + n, 60_000 + 0.001 * (n % 2)) for n in range(11)]
    scored = compute_trailing_zscores(
        make_tick_df(spark, [(95, 1e12), *baseline_ticks]), TEN_SECOND_LADDER
    )
    history = [price for _, price in baseline_ticks[:10]]
    expected = (baseline_ticks[10][1] - statistics.mean(history)) / statistics.stdev(
        history
    )
    assert scored.filter("tick_id = 11").first().z_10s == pytest.approx(expected)


def test_scores_only_window_end_ticks_against_prior_ticks(spark):
    history = [(0, 1.0), (9.999999, 3.0)]
    boundary_ticks = [(10, 4.0), (10, 6.0)]
    unaligned_ticks = [(11, 9.0)]
    ticks = make_tick_df(
        spark, [*history, *boundary_ticks, *unaligned_ticks, (30, 1.0)]
    )
    assert_same_rows(
        score_ticks(ticks, TEN_SECOND_LADDER),
        [("A", timestamp_at(10), "10s", 4 / 2**0.5)],
    )


def test_no_timestamp_has_all_six_window_labels(spark):
    ticks = make_tick_df(
        spark, [(seconds, float(seconds % 7)) for seconds in range(0, 1300, 5)]
    )
    scores_by_ts = group_rows(
        collect_sorted_rows(score_ticks(ticks)), lambda row: row[1]
    )
    labels_by_ts = {ts: {row[2] for row in rows} for ts, rows in scores_by_ts.items()}
    assert labels_by_ts[timestamp_at(600)] == {"30s", "1m", "5m", "30m", "1h"}
    assert labels_by_ts[timestamp_at(900)] == {"30s", "1m", "5m", "15m", "30m"}
    assert max(map(len, labels_by_ts.values())) == 5


def test_zscore_handles_near_zero_stddev_and_missing_stats(spark):
    cases = {
        "at the limit": (1.0, 0.0001, 0.0),
        "above it": (1.0, 0.0002, 5000.0),
        "no deviation": (1.0, None, 0.0),
        "NaN deviation": (1.0, NAN, NAN),
        "no mean": (None, 1.0, None),
    }
    entries = spark.createDataFrame(
        [
            ("A", timestamp_at(0), label, mean, stddev)
            for label, (mean, stddev, _) in cases.items()
        ],
        "symbol string, ts timestamp, window_label string, avg_price double, std_price double",
    )
    scores = score_against_published(make_tick_df(spark, [(0, 2.0)]), entries).drop(
        "symbol", "ts"
    )
    assert_same_rows(scores, [(label, score) for label, (*_, score) in cases.items()])


def test_nested_scores_require_tick_and_label_and_keep_max_score(spark):
    ticks = make_tick_df(spark, [(0, 2.0), (0, 3.0), (5, None), (10, 1.0), (20, 1.0)])
    published = [
        *[(0, "1m", 1.0, 1.0)] * 2,
        (0, "1m", 1.0, 0.5),
        (0, "1m", None, 1.0),
        (0, "5m", 1.0, NAN),
        (0, "5m", 1.0, 1.0),
        (5, "1m", 1.0, 1.0),
        (5, "5m", 1.0, None),
        (10, None, 1.0, 1.0),
        (15, "1m", 1.0, 0.0),
    ]
    entries = spark.createDataFrame(
        [("A", timestamp_at(seconds), *fields) for seconds, *fields in published],
        "symbol string, ts timestamp, window_label string, avg_price double, std_price double",
    )
    scores = score_against_published_nested(ticks, entries).select(
        "ts", F.inline_outer("zscores")
    )
    expected = [
        (timestamp_at(0), "1m", 4.0),
        (timestamp_at(0), "5m", NAN),
        (timestamp_at(5), "1m", None),
        (timestamp_at(5), "5m", 0.0),
    ]
    assert_same_rows(scores, expected)


def test_filtered_out_ticks_contribute_to_stats_but_are_not_scored(spark):
    ticks = make_tick_df(spark, [(0, 1.0), (5, 3.0), (11, 4.0), (12, 9.0)])
    scored = compute_asof_zscores(ticks, TEN_SECOND_LADDER, wanted=F.col("price") == 4)
    assert_same_rows(scored.select("ts", "z_10s"), [(timestamp_at(11), 2 / 2**0.5)])
