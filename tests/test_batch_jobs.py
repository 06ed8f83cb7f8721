"""Tests for batch job output and idempotency, including reruns after a failure."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    stopped_at,
    write_file,
)
from tickladder import storage
from tickladder.jobs import stages, store_upkeep
from tickladder.jobs.archive import merge_into_archive
from tickladder.jobs.quarantine import split_ticks
from tickladder.jobs.repair import repair_stats
from tickladder.jobs.score_table import backfill_scores, update_scores
from tickladder.operators.moving_stats import WINDOW_KEY, moving_stats
from tickladder.operators.routing import read_routes
from tickladder.operators.ticks import priced
from tickladder.plans import ingest_sql, inputs, statistics_sql
from tickladder.sinks.tables import Table, upsert_by_key


def list_partition_dirs(folder):
    return sorted(path.name for path in folder.iterdir() if "=" in path.name)


def count(spark, path):
    return spark.read.parquet(str(path)).count()


def test_backfill_partitions_by_label_and_date_and_overwrites_existing_output(
    spark, small_dir, odd_dir, tmp_path
):
    backfill_scores(spark, inputs.path(small_dir, "price_ticks"), str(tmp_path))
    scores = backfill_scores(spark, inputs.path(odd_dir, "price_ticks"), str(tmp_path))
    assert_matches_sql(scores, statistics_sql.ARCHIVE_SCORES, odd_dir)
    date_partitions = list_partition_dirs(tmp_path / "scores" / "label=30s")
    assert date_partitions == ["utc_date=2025-02-28", "utc_date=2025-03-01"]


def test_incremental_update_is_idempotent_and_recovers_from_failure(
    spark, odd_dir, tmp_path
):
    ticks_path = inputs.path(odd_dir, "price_ticks")
    output_dir = str(tmp_path)
    for _ in range(2):
        update_scores(spark, ticks_path, output_dir, until=MIDNIGHT)
    with stopped_at(Table, "append"):
        update_scores(spark, ticks_path, output_dir)
    for _ in range(2):
        scores = update_scores(spark, ticks_path, output_dir)
        assert_matches_sql(scores, statistics_sql.INCREMENTAL_SCORES, odd_dir)


def test_repair_does_not_double_count_after_failure_or_rerun(
    spark, odd_dir, odd_rows, tmp_path
):
    def is_late_after_midnight(ts, received_at):
        return ts and received_at > MIDNIGHT and (received_at - ts).total_seconds() > 10

    initial_rows = [
        row for row in odd_rows["price_ticks"] if not is_late_after_midnight(*row[3:])
    ]
    with stopped_at(Table, "upsert", after=True):
        repair_stats(
            spark,
            write_file(tmp_path / "t", "price_ticks", initial_rows),
            str(tmp_path),
        )
    for _ in range(2):
        repaired_df = repair_stats(
            spark, inputs.path(odd_dir, "price_ticks"), str(tmp_path)
        )
    assert_matches_sql(repaired_df, statistics_sql.REPAIRED_WINDOWS, odd_dir)
    expected_df = moving_stats(priced(inputs.ticks(spark, odd_dir)))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/stats").select(*expected_df.columns),
        expected_df,
    )


def test_repair_includes_ticks_archived_out_of_arrival_order(spark, tmp_path):
    # Each tick is (price, event time, arrival time), with times in seconds. The second file does
    # not advance the maximum arrival time.
    batches = [
        [(1.0, 0, 1), (2.0, 1, 90_000), (3.0, 3000, 3001), (4.0, 6000, 6100)],
        [(5.0, 2, 90_000), (6.0, 3, 60), (7.0, 4, 5), (8.0, 40_000, 41_000)],
    ]
    archive_dir = tmp_path / "tick archive"
    output_dir = tmp_path / "output"
    for batch_id, ticks in enumerate(batches):
        rows = [
            (0, "A", price, timestamp_at(event_time), timestamp_at(arrival_time))
            for price, event_time, arrival_time in ticks
        ]
        write_file(archive_dir / f"{batch_id}.parquet", "price_ticks", rows)
        repaired_df = repair_stats(spark, str(archive_dir), str(output_dir))
    assert max(
        collect_sorted_rows(
            repaired_df.filter("window_label = '30s'").select("late_ticks")
        )
    ) == (3,)
    expected_df = moving_stats(spark.read.parquet(str(archive_dir)))
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/stats").select(*expected_df.columns),
        expected_df,
    )
    files_before = sorted(output_dir.rglob("*"))
    repair_stats(spark, str(archive_dir), str(output_dir))
    assert sorted(output_dir.rglob("*")) == files_before


def test_stages_run_individually_and_are_idempotent(spark, odd_dir, odd_rows, tmp_path):
    responses_path = inputs.path(odd_dir, "poll_responses")
    routes = inputs.routes(spark, odd_dir)

    def run(*stage_names):
        return stages.run_stages(
            spark, responses_path, routes, str(tmp_path), stage_names
        )

    with pytest.raises(RuntimeError, match="incomplete"):
        run("score")
    with pytest.raises(ValueError, match="unknown stages"):
        run("polish")
    for stage in stages.STAGES:
        run(stage)
    loaded_df = run(*stages.STAGES).select(*WINDOW_KEY, "target_name", "zscore_price")
    assert_matches_sql(loaded_df, statistics_sql.LOADED_POLL_SCORES, odd_dir)
    rejected_sql = f"""
        SELECT poll_id FROM {ingest_sql.POLL_OUTCOMES} WHERE outcome NOT IN ('sent', 'skipped')"""
    quarantine_df = spark.read.parquet(f"{tmp_path}/poll_quarantine")
    assert_matches_sql(quarantine_df.select("poll_id"), rejected_sql, odd_dir)
    assert set(collect_sorted_rows(quarantine_df.drop("reason"))) <= set(
        odd_rows["poll_responses"]
    )


def test_every_record_is_a_valid_tick_or_quarantined_unchanged(
    spark, odd_dir, odd_rows, tmp_path
):
    rejected = split_ticks(spark, inputs.topic(odd_dir, "tick_messages"), str(tmp_path))
    rejected = collect_sorted_rows(rejected.drop("reason"))
    valid = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ticks"))
    records = odd_rows["tick_messages"]
    assert set(rejected) <= set(records)
    assert sorted(row[:2] for row in valid + rejected) == sorted(
        row[:2] for row in records
    )


def test_archive_merge_is_idempotent(spark, odd_dir, tmp_path):
    sources = inputs.path(odd_dir, "price_ticks"), inputs.topic(
        odd_dir, "tick_messages"
    )
    for _ in range(2):
        archive_df = merge_into_archive(spark, *sources, str(tmp_path))
    assert_matches_sql(archive_df, ingest_sql.MERGED_ARCHIVE, odd_dir)
    assert list_partition_dirs(tmp_path / "archive") == [
        "utc_date=2025-02-28",
        "utc_date=2025-03-01",
    ]


def test_compaction_row_counts_reconcile(spark, odd_dir, odd_rows, tmp_path):
    store_path = inputs.path(odd_dir, "stored_scores")
    total_copies = (
        store_upkeep.compact_store(spark, store_path, str(tmp_path))
        .agg(F.sum("copies"))
        .first()[0]
    )
    assert total_copies + count(spark, tmp_path / "quarantine") == len(
        odd_rows["stored_scores"]
    )


def test_compaction_preserves_labels_unsafe_for_partition_paths(spark, tmp_path):
    labels = ["x" * 300, "__HIVE_DEFAULT_PARTITION__", "", "1M", "1m", "../a"]
    rows = [
        (score_id, MIDNIGHT, "A", label, 1.0, MIDNIGHT)
        for score_id, label in enumerate(labels)
    ]
    store_path = write_file(tmp_path / "store.parquet", "stored_scores", rows)
    compacted_df = store_upkeep.compact_store(spark, store_path, str(tmp_path))
    assert sorted(row.window_label for row in compacted_df.collect()) == sorted(labels)


def test_read_routes_handles_many_routes_per_label(spark):
    route_rows = [
        (route_id, "30s", f"target-{route_id}") for route_id in range(5_000, 0, -1)
    ]
    assert read_routes(make_df(spark, "score_routes", route_rows)) == {
        "30s": "target-1"
    }


def test_row_counts_reconcile_after_successive_and_repeated_expiry(
    spark, odd_dir, odd_rows, tmp_path
):
    store_path = inputs.path(odd_dir, "stored_scores")
    for cutoff in (timestamp_at(-600), MIDNIGHT):
        for _ in range(2):
            store_upkeep.expire_scores(spark, store_path, str(tmp_path), cutoff)
        store_path = f"{tmp_path}/store/{list_partition_dirs(tmp_path / 'store')[-1]}"
    total_removed = (
        spark.read.parquet(f"{tmp_path}/summaries").agg(F.sum("removed")).first()[0]
    )
    assert total_removed + count(spark, store_path) == len(odd_rows["stored_scores"])


class TestUpsert:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = Table(f"{tmp_path}/table", "ts timestamp, value int", ["utc_date"])
        table.replace(
            spark.createDataFrame(
                [(timestamp_at(-1), 1), (timestamp_at(0), 1), (timestamp_at(1), 1)],
                table.columns,
            )
        )
        return table

    @staticmethod
    def upsert(spark, table, *rows):
        table.upsert(spark.createDataFrame(rows, table.columns), upsert_by_key(["ts"]))

    def test_leaves_other_partitions_untouched(self, spark, table, tmp_path):
        previous_partition = tmp_path / "table" / "utc_date=2025-02-28"
        files_before = sorted(previous_partition.iterdir())
        self.upsert(spark, table, (timestamp_at(1), 2), (timestamp_at(2), 2))
        assert_same_rows(
            table.read(spark),
            [
                (timestamp_at(-1), 1),
                (timestamp_at(0), 1),
                (timestamp_at(1), 2),
                (timestamp_at(2), 2),
            ],
        )
        assert sorted(previous_partition.iterdir()) == files_before

    def test_does_not_read_other_partitions(self, spark, table, tmp_path):
        for file in (tmp_path / "table" / "utc_date=2025-02-28").glob("*.parquet"):
            # Intentionally corrupt the file so that reading this partition would fail.
            file.write_bytes(b"x" * file.stat().st_size)
        self.upsert(spark, table, (timestamp_at(1), 2))
        partition_df = table.read(spark, F.col("utc_date") == MIDNIGHT.date())
        assert_same_rows(partition_df, [(timestamp_at(0), 1), (timestamp_at(1), 2)])

    def test_interrupted_upsert_is_applied_exactly_once(self, spark, table):
        with stopped_at(Table, "replace_partitions"):
            self.upsert(spark, table, (timestamp_at(0), 2), (timestamp_at(1), 2))
        self.upsert(spark, table, (timestamp_at(1), 3))
        self.upsert(spark, table, (timestamp_at(2), 4))
        assert_same_rows(
            table.read(spark),
            [
                (timestamp_at(-1), 1),
                (timestamp_at(0), 2),
                (timestamp_at(1), 3),
                (timestamp_at(2), 4),
            ],
        )


def test_workspace_is_under_checkpoint_dir(spark):
    assert storage.new_workspace(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
