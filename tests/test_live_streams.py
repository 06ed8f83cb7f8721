"""Tests for streaming jobs on live input: watermarks, revised results and state size."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_log_rows,
    make_message,
    collect_sorted_rows,
    stopped_at,
    make_tick_rows,
    write_file,
)
from tickladder.ladder import Rung
from tickladder.operators.messages import stats_entries
from tickladder.operators.moving_stats import moving_stats
from tickladder.sources.tables import ParquetSource
from tickladder.sources.topics import FolderTopic
from tickladder.streaming import progress, runner, scoring, stats
from tickladder.streaming.runner import StreamSettings

LADDER = [Rung("10s", 10, 10), Rung("1m", 60, 60)]


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(f"{tmp_path}/checkpoint")


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a new Parquet file and returns the table directory."""

    def append_rows(table_name, rows):
        table_dir = tmp_path / table_name
        write_file(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
        )
        return str(table_dir)

    return append_rows


def make_tick_records(*prices):
    return make_log_rows(
        [make_message(seconds, "A", price=price) for seconds, price in prices]
    )


def count_state_rows(spark, checkpoint):
    operators = collect_sorted_rows(
        spark.read.format("state-metadata").load(checkpoint).select("operatorId")
    )
    reader = spark.read.format("statestore")
    return sum(
        reader.load(checkpoint, operatorId=operator_id).count()
        for (operator_id,) in operators
    )


def test_late_tick_updates_only_open_windows(spark, tmp_path, settings, deliver):
    drop_counts = []
    drop_log_path = f"{tmp_path}/late-drops"
    for prices in ([(1, 1.0), (25, 2.0)], [(2, 6.0)], [(70, 9.0)]):
        source = FolderTopic(deliver("tick_messages", make_tick_records(*prices)))
        with progress.logged_progress(spark, drop_log_path):
            stats.start_final_stats_table(
                spark, source, str(tmp_path), settings, LADDER
            ).drain()
        drop_counts.append(progress.count_late_drops(spark, drop_log_path))
    closed_windows = (
        stats.final_stats_table(str(tmp_path)).read(spark).drop("symbol", "std_price")
    )
    assert drop_counts == [0, 1, 1]
    expected = [
        (timestamp_at(10), "10s", 1, 1.0),
        (timestamp_at(30), "10s", 1, 2.0),
        (timestamp_at(60), "1m", 3, 3.0),
    ]
    assert_same_rows(closed_windows, expected)


def test_windows_match_batch_when_slide_does_not_divide_a_day(
    spark, tmp_path, settings, deliver
):
    ladder = [Rung("odd", 22, 11)]
    rows = make_tick_rows([(seconds, 1.0) for seconds in (0, 9, 30, 99)])
    source = ParquetSource(deliver("price_ticks", rows), "price_ticks")
    stats.start_final_stats_table(
        spark, source, str(tmp_path), settings, ladder
    ).drain()
    batch_stats = moving_stats(source.read(spark), ladder)
    closed_windows = stats.final_stats_table(str(tmp_path)).read(spark)
    assert_same_rows(
        closed_windows, batch_stats.filter(batch_stats.ts <= timestamp_at(89))
    )


def test_revision_republishes_unchanged_windows_with_same_end(
    spark, tmp_path, settings, deliver
):
    stats_topic = FolderTopic(f"{tmp_path}/stats")
    for records in (
        make_tick_records((55, 1.0)),
        make_tick_records((48, 3.0)) + make_log_rows([b"{}"], 7),
    ):
        source = FolderTopic(deliver("tick_messages", records))
        stats.start_moving_stats(
            spark, source, stats_topic, str(tmp_path), settings, LADDER
        ).drain()
    entries = stats_entries(stats_topic.read(spark))
    minute_entries = (
        entries.filter(entries.ts == timestamp_at(60))
        .orderBy("appended_at", "entry_no")
        .collect()
    )
    versions = [(entry.window_label, entry.avg_price) for entry in minute_entries]
    assert versions == [("10s", 1.0), ("1m", 1.0), ("10s", 1.0), ("1m", 2.0)]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine.select("msg_offset", "reason")) == [
        (7, "no_time")
    ]


def test_data_loss_before_replay_does_not_fail_job(spark, tmp_path, settings):
    source = FolderTopic(f"{tmp_path}/ticks", tolerate_loss=True)
    stats_topic = FolderTopic(f"{tmp_path}/stats")
    lost_path, retained_path = (
        tmp_path / "ticks" / name for name in ("lost.parquet", "kept.parquet")
    )

    def run_job():
        stats.start_moving_stats(
            spark, source, stats_topic, str(tmp_path), settings, LADDER
        ).drain()

    write_file(lost_path, "tick_messages", make_tick_records((1, 1.0)))
    with stopped_at(FolderTopic, "append"):
        run_job()
    lost_path.unlink()
    write_file(retained_path, "tick_messages", make_tick_records((2, 5.0)))
    run_job()
    entries = stats_entries(stats_topic.read(spark)).select("window_label", "avg_price")
    assert collect_sorted_rows(entries) == [("10s", 5.0), ("1m", 5.0)]


@pytest.mark.parametrize("job", ["closed windows", "direct scoring"])
def test_state_does_not_grow_with_input(spark, tmp_path, settings, deliver, job):
    state_sizes = []
    for start in (0, 600):
        prices = [
            (seconds, float(seconds % 7)) for seconds in range(start, start + 600)
        ]
        source = ParquetSource(
            deliver("price_ticks", make_tick_rows(prices, "A", start)), "price_ticks"
        )
        if job == "closed windows":
            stats_topic = FolderTopic(f"{tmp_path}/stats")
            stats.start_closed_windows(
                spark, source, stats_topic, settings, LADDER
            ).drain()
        else:
            scoring.start_direct_scoring(
                spark, source, str(tmp_path), settings, LADDER
            ).drain()
        state_sizes.append(count_state_rows(spark, settings.checkpoint))
    assert 0 < state_sizes[0] == state_sizes[1] < 20


def test_console_sink_receives_published_messages(spark, tmp_path, settings, deliver):
    windows = [{"window": "30s", "avg_price": 1.0, "std_price": 0.5}]
    stats_rows = make_log_rows(
        [make_message(seconds, "A", windows=windows) for seconds in (5, 15)]
    )
    ticks = FolderTopic(
        deliver("tick_messages", make_tick_records((5, 2.0), (15, 2.0)))
    )
    topics = (
        ticks,
        FolderTopic(deliver("stats_messages", stats_rows)),
        FolderTopic(f"{tmp_path}/z"),
    )
    console_query = (
        scoring.start_scoring(spark, *topics, settings, console=True)
        .drain()
        .queries[-1]
    )
    assert [bytes(record.payload) for record in topics[-1].read(spark).collect()] == [
        b'{"timestamp":"2025-03-01T00:00:05.000Z","symbol":"A",'
        b'"zscores":[{"window":"30s","zscore_price":2.0}]}'
    ]
    assert "Console" in console_query.lastProgress.sink.description
    assert sum(batch.numInputRows for batch in console_query.recentProgress) == 1


def test_resumed_backlog_emits_scores_as_lagging_input_catches_up(
    spark, tmp_path, deliver
):
    settings = StreamSettings(f"{tmp_path}/checkpoint", backlog=True)
    windows = [{"window": "30s", "avg_price": 1.0, "std_price": 0.5}]
    prices = [(seconds, 2.0) for seconds in range(0, 105, 5)]
    ticks = FolderTopic(deliver("tick_messages", make_tick_records(*prices)))
    scores = FolderTopic(f"{tmp_path}/z")
    published_counts = []
    for event_times in (range(0, 25, 5), range(25, 105, 5)):
        stats_rows = make_log_rows(
            [make_message(seconds, "A", windows=windows) for seconds in event_times]
        )
        stats_topic = FolderTopic(deliver("stats_messages", stats_rows))
        (query,) = (
            scoring.start_scoring(spark, ticks, stats_topic, scores, settings)
            .wait()
            .queries
        )
        published_counts.append(scores.read(spark).count())
    assert published_counts == [3, 19]
    assert len(query.lastProgress.stateOperators) == 1
    assert count_state_rows(spark, f"{settings.checkpoint}/join") == 2


def test_query_failure_stops_other_queries_in_job(spark, settings, deliver):
    source = runner.Feed(
        FolderTopic(deliver("tick_messages", make_tick_records((0, 1.0))))
    )

    def make_starter(handler):
        return lambda stage_settings: runner.start_foreach_batch(
            source.stream(spark, stage_settings), handler, stage_settings
        )

    starters = {
        "steady": make_starter(lambda *_: None),
        "failing": make_starter(lambda *_: 1 / 0),
    }
    with pytest.raises(StreamingQueryException):
        runner.start_stages(starters, settings).wait()
    assert spark.streams.active == []
