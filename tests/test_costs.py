"""Processing cost scales with new input or requested output, and hot keys are split."""

from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_log_rows,
    make_message,
    collect_sorted_rows,
    make_tick_df,
    write_file,
)
from tickladder.functions.times import DAY_S
from tickladder.jobs.repair import repair_stats
from tickladder.ladder import Rung
from tickladder.models import cusum
from tickladder.operators import histories
from tickladder.operators.long_windows import build_segment_rows
from tickladder.operators.messages import decode_ticks
from tickladder.operators.moving_stats import moving_stats
from tickladder.operators.polls import check_polls, deduplicate_valid_polls
from tickladder.operators.skew import assign_id_blocks
from tickladder.sinks.tables import BY_HOUR, ChangeTable
from tickladder.sources.tables import ParquetSource
from tickladder.sources.topics import FolderTopic
from tickladder.streaming import alerts, extraction, loading, ticks
from tickladder.streaming.runner import StreamSettings


@contextmanager
def rows_moved(spark):
    """Count the input and output records of the Spark stages run inside the `with` block."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    metrics = SimpleNamespace()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    stages = map(sc.statusStore().lastStageAttempt, stage_ids)
    metrics.rows = sum(stage.inputRecords() + stage.outputRecords() for stage in stages)


def largest(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("job", ["alerts", "upsert", "dedup", "repair"])
def test_incremental_run_cost_is_independent_of_table_size(spark, tmp_path, job):
    def run_job(base_dir, event_times):
        input_dir = base_dir / "inbox"
        output_dir = str(base_dir)
        if job == "repair":
            rows = [
                (0, "A", 1.0, timestamp_at(60 * s), timestamp_at(60 * s + 20))
                for s in event_times
            ]
            write_file(input_dir / f"{event_times[0]}.parquet", "price_ticks", rows)
            return repair_stats(
                spark, str(input_dir), output_dir, ladder=[Rung("1m", 60, 60)]
            )
        entries = [[{"window": "30s", "zscore_price": z}] for z in (4, 0, 5)]
        rows = make_log_rows(
            [make_message(s, "A", price=1, zscores=entries[s % 3]) for s in event_times]
        )
        write_file(input_dir / f"{event_times[0]}.parquet", "zscore_messages", rows)
        store_path = write_file(base_dir / "store.parquet", "stored_scores", [])
        start_job, *job_args = {
            "alerts": [alerts.start_alerts],
            "upsert": [loading.start_upserting, {"30s": "fast"}, store_path],
            "dedup": [ticks.start_deduplication],
        }[job]
        settings = StreamSettings(f"{output_dir}/checkpoint", backlog=True)
        return start_job(
            spark, FolderTopic(str(input_dir)), *job_args, output_dir, settings
        ).wait()

    costs = []
    for size in (300, 3000):
        run_job(tmp_path / str(size), range(3000 - size, 3000))
        with rows_moved(spark) as metrics:
            run_job(tmp_path / str(size), range(3000, 3030))
        costs.append(metrics.rows)
    assert 30 < costs[1] <= 1.1 * costs[0]


def test_change_table_compacts_when_max_writes_is_exceeded(spark, tmp_path):
    def get_max_per_timestamp(df):
        return df.groupBy("ts").agg(F.max("value").alias("value"))

    schema = "ts timestamp, value int"
    table = ChangeTable(
        str(tmp_path), schema, BY_HOUR, combine=get_max_per_timestamp, max_writes=2
    )
    row_counts = []
    for value in (1, 3, 2):
        table.add(spark.createDataFrame([(timestamp_at(0), value)], schema))
        row_counts.append(spark.read.parquet(table.path).count())
    assert (row_counts, collect_sorted_rows(table.read(spark))) == (
        [1, 2, 1],
        [(timestamp_at(0), 3)],
    )


def test_one_day_window_with_ten_second_slide_has_bounded_intermediate_rows(spark):
    ticks_df = spark.range(0, DAY_S, 10).selectExpr(
        "'A' symbol", "timestamp_seconds(id) ts", "1d price"
    )
    ladder = [Rung("1d", DAY_S)]
    assert moving_stats(ticks_df, ladder).count() == 17_279
    assert build_segment_rows(ticks_df, ladder).count() < 2.1 * 17_279


def test_long_windows_match_builtin_window_aggregation(spark):
    prices = [(s * 7.5, 6e4 + s % 5) for s in range(-300, 300, 7)]
    ticks_df = make_tick_df(
        spark, [*prices, (9000, None), (15000, NAN), (15020, 1.0), (30000, INF)]
    )
    ladder = [
        Rung("fine", 1000, 30),
        Rung("long", 4000, 1500, 20),
        Rung("short", 30, 5),
    ]
    expected = []
    for rung in ladder:
        durations = (
            f"{seconds} seconds"
            for seconds in (rung.length_s, rung.slide_s, rung.offset_s)
        )
        aggregates = (
            F.count("*"),
            F.avg("price"),
            F.coalesce(F.stddev("price"), F.lit(0.0)),
        )
        window_end = F.window("ts", *durations)["end"]
        expected += collect_sorted_rows(
            ticks_df.groupBy("symbol", window_end, F.lit(rung.label)).agg(*aggregates)
        )
    assert_same_rows(moving_stats(ticks_df, ladder), expected)


def test_cusum_cost_is_linear_for_constant_drift(spark, tiny_groups, monkeypatch):
    row_counts, original_follow = [], cusum._follow

    def follow_spy(blocks, *args):
        row_counts.append(blocks.count())
        return original_follow(blocks, *args)

    monkeypatch.setattr(cusum, "_follow", follow_spy)
    scores_df = make_df(
        spark,
        "stored_scores",
        [(n, timestamp_at(n), "A", "1m", 1.0, timestamp_at(n)) for n in range(400)],
    )
    expected = [("A", "1m", timestamp_at(n), "up", 5.5, 11) for n in range(10, 400, 11)]
    assert_same_rows(cusum.detect_drift(scores_df), expected)
    assert sum(row_counts) <= 5 * 400


def test_sparse_ids_produce_few_blocks_of_bounded_size(spark, tiny_groups):
    body = '{"symbol":"A","price":"1"}'
    polls = make_df(
        spark,
        "poll_responses",
        [(n << 22, 0, 100, timestamp_at(n // 3), 200, body) for n in range(300)],
    )
    blocks = assign_id_blocks(polls, ["collector_id"], "poll_id")
    assert largest(blocks, "block") <= 50
    assert blocks.select("block").distinct().count() <= 8
    deduplicated = deduplicate_valid_polls(check_polls(polls)).select("poll_id")
    assert_same_rows(deduplicated, [(n << 22,) for n in range(0, 300, 3)])


def test_hot_pane_is_split_without_changing_trailing_averages(spark, tiny_groups):
    ticks_df = make_tick_df(spark, [(n / 5, float(n)) for n in range(400)])
    assert largest(histories.assign_pane_blocks(ticks_df, 30), "pane", "block") <= 50
    result_df = histories.with_trailing_windows(
        ticks_df, [Rung("30s", 30), Rung("1m", 60)]
    )

    def compute_trailing_mean(tick_id, lookback_ticks):
        return (max(tick_id - lookback_ticks, 0) + tick_id - 1) / 2 if tick_id else None

    expected = [
        (n, compute_trailing_mean(n, 150), compute_trailing_mean(n, 300))
        for n in range(400)
    ]
    assert_same_rows(
        result_df.select("tick_id", "avg_price_0", "avg_price_1"), expected
    )


def test_polls_are_deduplicated_by_timestamp_before_shuffle_and_keep_their_price(
    spark, tmp_path
):
    polls = [
        (n, 0, 100, timestamp_at(n % 2), 200, f'{{"symbol":"A","price":"{n}.5"}}')
        for n in range(3000)
    ]
    source = ParquetSource(
        write_file(tmp_path / "p.parquet", "poll_responses", polls), "poll_responses"
    )
    assert (
        extraction.deduplicate_within_batches(check_polls(source.read(spark))).count()
        == 2
    )
    topic = FolderTopic(f"{tmp_path}/ticks")
    settings = StreamSettings(f"{tmp_path}/checkpoint")
    extraction.start_extraction(spark, source, topic, str(tmp_path), settings).drain()
    published = collect_sorted_rows(
        decode_ticks(topic.read(spark)).select("msg_offset", "ts", "price")
    )
    assert sorted(ts for _, ts, _ in published) == [timestamp_at(0), timestamp_at(1)]
    assert all(
        (ts, price) == (timestamp_at(poll_id % 2), poll_id + 0.5)
        for poll_id, ts, price in published
    )
