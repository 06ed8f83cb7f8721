"""Feed health metrics: failed polls, missing offsets, outages, stale prices and late ticks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.functions.numbers import sum_if
from tickladder.functions.times import (
    DAY_S,
    HOUR_S,
    MICROS,
    floor_seconds,
    floor_time,
    micros_between,
    seconds_between,
)
from tickladder.functions.windows import (
    explode_rungs,
    first_window_end,
    last_window_end,
    previous_window_end,
)
from tickladder.ladder import DEFAULT_LATENESS_S, STANDARD_LADDER, Ladder, common_pane_s
from tickladder.operators.ordering import collapse_runs, neighbour_pairs
from tickladder.operators.polls import check_polls, deduplicate_valid_polls
from tickladder.operators.skew import assign_id_blocks, assign_ordered_blocks
from tickladder.operators.ticks import EVENT_ORDER, priced, timed
from tickladder.storage import checkpoint_reliably

# 2^16 HyperLogLog buckets give distinct counts with a standard error of 0.4%.
_SKETCH_BITS = 16
# Limits the relative rank error of the delay quantiles to 1/20,000.
_DELAY_ACCURACY = 20_000


def count_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Count the polls that failed, were skipped or produced ticks, per collector and hour."""
    keys = ["collector_id", "hour_start"]
    reason = F.col("reason")
    checked_polls = checkpoint_reliably(
        check_polls(polls).select(
            "collector_id",
            floor_time("fetched_at", HOUR_S).alias("hour_start"),
            *("poll_id", "symbol", "price", "ts", "reason"),
        )
    )
    is_failed = reason.isNotNull()
    hourly_counts = checked_polls.groupBy(*keys).agg(
        F.count("*").alias("polls"),
        F.count_if(reason == "timeout").alias("timeouts"),
        F.count_if(reason == "http_error").alias("http_errors"),
        F.count_if(~reason.isin("timeout", "http_error")).alias("invalid"),
        F.count_if(~is_failed).alias("valid"),
    )
    runs = collapse_runs(
        assign_id_blocks(
            checked_polls.select(*keys, "poll_id", is_failed.alias("failed")),
            keys,
            "poll_id",
        ),
        keys=keys,
        order=["poll_id"],
        values=["failed"],
        continues=lambda before, after: before["failed"] == after["failed"],
    )
    longest_failure_runs = (
        runs.filter("first.failed").groupBy(*keys).agg(F.max("length").alias("longest"))
    )
    ticks = deduplicate_valid_polls(checked_polls).withColumn(
        "hour_start", floor_time("ts", HOUR_S)
    )
    sent_counts = ticks.groupBy(*keys).agg(F.count("*").alias("sent"))
    return (
        hourly_counts.join(sent_counts, keys, "left")
        .join(longest_failure_runs, keys, "left")
        .fillna(0, ["sent", "longest"])
        .select(
            *keys,
            *("polls", "timeouts", "http_errors", "invalid"),
            (F.col("valid") - F.col("sent")).alias("skipped"),
            "sent",
            F.col("longest").alias("longest_failure_run"),
        )
    )


def find_missing_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find the offset ranges missing between consecutive records, per topic and shard."""
    topic_dfs = (
        records.withColumn("topic", F.lit(name)) for name, records in topics.items()
    )
    keys = ["topic", "shard_id"]
    records = reduce(DataFrame.unionByName, topic_dfs).select(
        *keys, "msg_offset", "appended_at"
    )
    blocks = assign_id_blocks(records, keys, "msg_offset")
    pairs = neighbour_pairs(blocks, keys, ["msg_offset"], ["appended_at"])
    prev_offset = F.col("before.msg_offset")
    next_offset = F.col("after.msg_offset")
    return pairs.filter(next_offset > prev_offset + 1).select(
        "topic",
        "shard_id",
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing"),
        F.col("before.appended_at").alias("before_at"),
        F.col("after.appended_at").alias("after_at"),
    )


def find_outages(ticks: DataFrame, gap_threshold_s: int = 30) -> DataFrame:
    """Find gaps over `gap_threshold_s` between a symbol's ticks, with the prices before and after.

    Such a gap cannot fit in a pane of that length, so only each pane's first and last tick matter.
    """
    tick = F.struct(*EVENT_ORDER, "price")
    panes = (
        priced(ticks)
        .groupBy("symbol", floor_time("ts", gap_threshold_s).alias("pane"))
        .agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
        .withColumn("block", floor_seconds("pane", DAY_S))
    )
    gaps = neighbour_pairs(panes, ["symbol"], ["pane"], ["first", "last"]).select(
        "symbol",
        F.col("before.last.ts").alias("gap_start"),
        F.col("after.first.ts").alias("gap_end"),
        seconds_between("before.last.ts", "after.first.ts").alias("gap_seconds"),
        F.col("before.last.price").alias("price_before"),
        F.col("after.first.price").alias("price_after"),
    )
    return gaps.filter(F.col("gap_seconds") > gap_threshold_s)


def find_stale_prices(
    ticks: DataFrame, min_duration_s: int = 30, max_gap_s: int = 30
) -> DataFrame:
    """Find periods in which a symbol keeps receiving ticks but its price does not change."""
    prices = priced(ticks).select("symbol", *EVENT_ORDER, "price")
    runs = collapse_runs(
        assign_ordered_blocks(
            prices, ["symbol"], EVENT_ORDER, floor_seconds("ts", HOUR_S)
        ),
        keys=["symbol"],
        order=EVENT_ORDER,
        values=["price"],
        continues=lambda before, after: (before["price"] == after["price"])
        & (seconds_between(before["ts"], after["ts"]) <= max_gap_s),
    )
    return runs.filter(seconds_between("first.ts", "last.ts") >= min_duration_s).select(
        "symbol",
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        "first.price",
        F.col("length").alias("ticks"),
    )


def count_late_drops(
    ticks: DataFrame,
    ladder: Ladder = STANDARD_LADDER,
    lateness_s: int = DEFAULT_LATENESS_S,
) -> DataFrame:
    """Count dropped late ticks per symbol and label if windows close `lateness_s` after they end.

    A tick's windows are evenly spaced, so the number it misses is computed arithmetically. Only
    the missed windows are exploded, to get their distinct count.
    """
    keys = ["symbol", "window_label"]
    pane_s = common_pane_s(ladder)
    pane = floor_seconds("ts", pane_s)
    watermark = F.timestamp_micros(
        F.unix_micros("received_at") - lateness_s * MICROS - 1
    )
    watermark_pane = F.greatest(floor_seconds(watermark, pane_s), pane)
    pane_counts = (
        timed(ticks)
        .groupBy("symbol", pane.alias("pane"), watermark_pane.alias("closed"))
        .count()
    )

    first_end = first_window_end(F.col("pane"))
    last_end = last_window_end(F.col("pane"))
    slide = F.col("slide_s")
    last_missed_end = F.least(previous_window_end(F.col("closed")), last_end)
    window_count = ((last_end - first_end) / slide).cast("long") + 1
    missed_count = ((last_missed_end - first_end) / slide).cast("long") + 1
    per_rung = pane_counts.select("*", explode_rungs(ladder))
    drop_counts = per_rung.groupBy(*keys).agg(
        F.sum("count").alias("ticks"),
        F.sum(F.col("count") * window_count).alias("memberships"),
        F.sum(F.col("count") * missed_count).alias("missed"),
        sum_if(missed_count > 0, "count").alias("ticks_hit"),
        sum_if(missed_count == window_count, "count").alias("ticks_lost"),
    )
    missed_ends = F.when(
        missed_count > 0, F.sequence(first_end, last_missed_end, slide)
    )
    affected_windows = (
        per_rung.filter(F.col("closed") > F.col("pane"))
        .select(*keys, F.explode(missed_ends).alias("end"))
        .groupBy(*keys)
        .agg(F.count_distinct("end").alias("windows_hit"))
    )
    return drop_counts.join(affected_windows, keys, "left").fillna(0, ["windows_hit"])


def estimate_delay_quantiles(
    ticks: DataFrame, lateness_s: int = DEFAULT_LATENESS_S
) -> DataFrame:
    """Estimate hourly arrival delay quantiles in microseconds, using mergeable sketches."""
    delay = micros_between("ts", "received_at")
    quantiles = F.percentile_approx(delay, [0.5, 0.99, 0.999], _DELAY_ACCURACY)
    return (
        ticks.filter(F.col("ts").isNotNull())
        .groupBy(floor_time("received_at", HOUR_S).alias("hour_start"))
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(delay > lateness_s * MICROS).alias("late_ticks"),
            F.max(delay).alias("max_us"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_us", "p99_us", "p999_us"])
            ),
        )
    )


def estimate_distinct_counts(ticks: DataFrame) -> DataFrame:
    """Estimate distinct symbols and (symbol, ts) pairs per hour and day from hourly sketches."""
    key_hashes = {
        "symbols": F.xxhash64("symbol"),
        "instants": F.xxhash64("symbol", "ts"),
    }
    hourly_sketches = (
        timed(ticks)
        .groupBy(floor_time("ts", HOUR_S).alias("hour"))
        .agg(
            F.count("*").alias("ticks"),
            *(
                F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in key_hashes.items()
            ),
        )
    )
    periods = F.create_map(
        F.lit("1h"), F.col("hour"), F.lit("1d"), floor_time("hour", DAY_S)
    )
    return (
        hourly_sketches.select(
            "*", F.explode(periods).alias("resolution", "period_start")
        )
        .groupBy("resolution", "period_start")
        .agg(
            F.sum("ticks").alias("ticks"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )
