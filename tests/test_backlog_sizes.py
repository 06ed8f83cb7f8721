"""Check that task and state store counts scale with backlog size without changing the results."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql, make_tick_rows, write_file, write_tables
from tickladder.operators.messages import STATS_METRICS, stats_entries
from tickladder.operators.moving_stats import WINDOW_KEY
from tickladder.plans import streams, streams_sql
from tickladder.sources.tables import ParquetSource
from tickladder.sources.topics import FolderTopic
from tickladder.streaming import runner, scoring, stats, ticks

BYTES_PER_STORE_KEY = "spark.tickladder.backlogBytesPerStore"
PRICES = [(second, 100.0 + second % 7) for second in range(200)]


@pytest.fixture
def run_in_two_halves(spark, tmp_path):
    """Run a job on a backlog sized for four state stores, then resume it after the input doubles."""

    def run(start_job):
        rows = make_tick_rows(PRICES)
        input_dir = tmp_path / "inbox"
        settings = runner.StreamSettings(f"{tmp_path}/checkpoint", backlog=True)
        for batch_id, batch in enumerate([rows[:100], rows[100:]]):
            write_file(input_dir / f"{batch_id}.parquet", "price_ticks", batch)
            spark.conf.set(
                BYTES_PER_STORE_KEY, (input_dir / "0.parquet").stat().st_size // 4 + 1
            )
            start_job(ParquetSource(str(input_dir), "price_ticks"), settings).wait()
        assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 4
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        return write_tables(tmp_path / "tables", price_ticks=rows)

    yield run
    spark.conf.unset(BYTES_PER_STORE_KEY)


def test_scores_match_sql_on_large_backlog(spark, tmp_path, run_in_two_halves):
    output_dir = str(tmp_path)
    data_dir = run_in_two_halves(
        lambda source, settings: scoring.start_direct_scoring(
            spark, source, output_dir, settings
        )
    )
    scores = scoring.streamed_scores_table(output_dir).read(spark)
    assert assert_matches_sql(scores, streams_sql.CLOSED_SCORES, data_dir) > 0


def test_closed_windows_match_sql_on_large_backlog(spark, tmp_path, run_in_two_halves):
    topic = FolderTopic(f"{tmp_path}/stats")
    metrics = ("ticks", *STATS_METRICS)
    data_dir = run_in_two_halves(
        lambda source, settings: stats.start_closed_windows(
            spark, source, topic, settings, figures=metrics
        )
    )
    entries = stats_entries(topic.read(spark), figures=metrics)
    windows = entries.selectExpr(*WINDOW_KEY, "bigint(ticks) AS ticks", *STATS_METRICS)
    assert assert_matches_sql(windows, streams_sql.CLOSED_WINDOW_STATS, data_dir) > 0


@pytest.mark.parametrize("path", ["inbox", "inbox/all.parquet"])
def test_post_scan_task_count_scales_with_backlog_size(spark, tmp_path, path):
    input_file = tmp_path / "inbox/all.parquet"
    write_file(input_file, "price_ticks", make_tick_rows([*PRICES, (400, 1.0)]))
    source = ParquetSource(f"{tmp_path}/{path}", "price_ticks")
    output_dir = str(tmp_path)
    settings = runner.StreamSettings(f"{tmp_path}/checkpoint", backlog=True)
    spark.conf.set(BYTES_PER_STORE_KEY, input_file.stat().st_size // 4 + 1)
    try:
        (query,) = (
            ticks.start_sessions(spark, source, output_dir, settings).wait().queries
        )
    finally:
        spark.conf.unset(BYTES_PER_STORE_KEY)

    tracker = spark.sparkContext.statusTracker()
    stages = sorted(
        tracker.getJobInfo(min(tracker.getJobIdsForGroup(query.runId))).stageIds
    )
    assert [tracker.getStageInfo(stage).numTasks for stage in stages[-2:]] == [4, 4]
    sessions = ticks.read_sessions(spark, output_dir, settings.checkpoint)
    assert sorted(sessions.select("ticks", "silent").collect()) == [
        (1, False),
        (200, True),
    ]


@pytest.mark.parametrize(
    ("plan", "statement", "table"),
    [
        (streams.stream_unmatched_ticks, streams_sql.UNMATCHED_TICKS, "tick_messages"),
        (streams.moving_stats_job, streams_sql.LIVE_WINDOW_STATS, "tick_messages"),
        (streams.stream_price_bars, streams_sql.MINUTE_BARS, "tick_messages"),
        (
            streams.stream_extract_ticks,
            streams_sql.DISTINCT_POLL_TIMESTAMPS,
            "poll_responses",
        ),
        (streams.stream_provisional_feed, streams_sql.PROVISIONAL_STATS, "price_ticks"),
    ],
    ids=["join", "revisions", "upserts", "deduplication", "deliveries"],
)
def test_stateful_queries_match_sql_on_large_backlog(
    spark, odd_dir, plan, statement, table
):
    spark.conf.set(
        BYTES_PER_STORE_KEY, Path(odd_dir, f"{table}.parquet").stat().st_size // 4 + 1
    )
    try:
        assert assert_matches_sql(plan(spark, odd_dir), statement, odd_dir) > 0
    finally:
        spark.conf.unset(BYTES_PER_STORE_KEY)
