"""Tests that each plan expressible in SQL returns the same columns and rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import make_epoch_boundary_tables
from tests.support import assert_matches_sql, write_tables
from tickladder.plans import (
    anomalies,
    anomalies_sql,
    connectors,
    connectors_sql,
    ingest,
    ingest_sql,
    market,
    market_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
)

SQL_BY_PLAN = {
    ingest.extract_ticks_job: ingest_sql.EXTRACTED_TICKS,
    ingest.decode_ticks: ingest_sql.DECODED_TICKS,
    ingest.quarantine_ticks: ingest_sql.REJECTED_TICKS,
    ingest.explode_stats: ingest_sql.UNNESTED_STATS,
    ingest.explode_zscores: ingest_sql.UNNESTED_SCORES,
    ingest.unrouted_scores: ingest_sql.UNROUTED_SCORES,
    ingest.dedup_consecutive: ingest_sql.TICKS_WITHOUT_REPEATED_TIMES,
    ingest.dedup_grid: ingest_sql.FIRST_TICKS_ON_GRID,
    ingest.merge_ticks_into_archive: ingest_sql.MERGED_ARCHIVE,
    statistics.ladder_stats: statistics_sql.STANDARD_WINDOW_STATS,
    statistics.custom_ladder_stats: statistics_sql.CUSTOM_WINDOW_STATS,
    statistics.tumbling_rollups: statistics_sql.TUMBLING_ROLLUPS,
    statistics.latest_published_stats: statistics_sql.LAST_PUBLISHED_STATS,
    statistics.tick_stats_join: statistics_sql.TICKS_WITH_STATS,
    statistics.repair_late_windows: statistics_sql.REPAIRED_WINDOWS,
    statistics.archive_zscores: statistics_sql.ARCHIVE_SCORES,
    statistics.zscore_backfill: statistics_sql.ARCHIVE_SCORES,
    statistics.zscore_incremental_run: statistics_sql.INCREMENTAL_SCORES,
    statistics.events_zscore: statistics_sql.EVENT_SCORES,
    statistics.polls_to_targets_job: statistics_sql.LOADED_POLL_SCORES,
    statistics.compact_stored_scores: statistics_sql.COMPACTED_SCORES,
    statistics.republish_scores: statistics_sql.NESTED_STORED_SCORES,
    statistics.expire_old_scores: statistics_sql.EXPIRED_SCORE_SUMMARIES,
    streams.stream_extract_ticks: streams_sql.DISTINCT_POLL_TIMESTAMPS,
    streams.moving_stats_job: streams_sql.LIVE_WINDOW_STATS,
    streams.zscore_job: streams_sql.SCORES_FROM_PUBLISHED_STATS,
    streams.load_zscores_job: streams_sql.LOADED_SCORES,
    streams.stream_chain_job: streams_sql.FINAL_PIPELINE_SCORES,
    streams.load_zscores_upsert: streams_sql.CURRENT_SCORES,
    streams.load_from_latest: streams_sql.SHARD_CONSUMPTION,
    streams.stream_closed_windows: streams_sql.CLOSED_WINDOW_STATS,
    streams.stream_provisional_feed: streams_sql.PROVISIONAL_STATS,
    streams.stream_late_drops: streams_sql.STATS_WITHOUT_LATE_TICKS,
    streams.stream_zscore_from_ticks: streams_sql.CLOSED_SCORES,
    streams.stream_dedup_ticks: streams_sql.LIVE_TICKS_ON_GRID,
    streams.stream_unmatched_ticks: streams_sql.UNMATCHED_TICKS,
    streams.stream_price_bars: streams_sql.MINUTE_BARS,
    streams.stream_feed_sessions: streams_sql.FEED_SESSIONS,
    streams.stream_latest_scores: streams_sql.LATEST_SCORES,
    streams.stream_score_alerts: streams_sql.SCORE_ALERTS,
    connectors.broker_topic_jobs: connectors_sql.RESULTS_PER_JOB,
    connectors.document_store_load: connectors_sql.DOCUMENTS_PER_SHARD,
    monitoring.collector_health: monitoring_sql.COLLECTOR_HEALTH,
    monitoring.offset_gaps: monitoring_sql.LOST_OFFSETS,
    monitoring.feed_gaps: monitoring_sql.FEED_OUTAGES,
    monitoring.stale_price_runs: monitoring_sql.FROZEN_PRICES,
    monitoring.late_tick_audit: monitoring_sql.LATENESS_LOSSES,
    monitoring.scoring_coverage: monitoring_sql.SCORING_COVERAGE,
    monitoring.reconcile_published_stats: monitoring_sql.PUBLISHED_VS_COMPUTED_MEANS,
    monitoring.stale_stats_bias: monitoring_sql.REVISION_BIAS,
    monitoring.reconcile_load: monitoring_sql.TOPIC_STORE_RECONCILIATION,
    anomalies.zscore_asof: anomalies_sql.ASOF_SCORES,
    anomalies.zscore_trailing: anomalies_sql.TRAILING_SCORES,
    anomalies.robust_zscore: anomalies_sql.ROBUST_SCORES,
    anomalies.zscore_calibration: anomalies_sql.SCORE_CALIBRATION,
    anomalies.zscore_wide: anomalies_sql.SCORES_SIDE_BY_SIDE,
    anomalies.anomaly_episodes: anomalies_sql.EXTREME_EPISODES,
    anomalies.top_anomalies: anomalies_sql.MOST_EXTREME_SYMBOLS,
    anomalies.market_wide_anomalies: anomalies_sql.MARKET_BREADTH,
    anomalies.alert_threshold_sweep: anomalies_sql.THRESHOLD_QUALITY,
    market.resample_forward_fill: market_sql.FORWARD_FILLED_PRICES,
    market.time_weighted_stats: market_sql.TIME_WEIGHTED_STATS,
    market.realized_volatility: market_sql.HOURLY_VOLATILITY,
    market.max_drawdown: market_sql.DEEPEST_DRAWDOWNS,
    market.lead_symbol_beta: market_sql.BETAS_TO_LEAD,
    market.band_breakouts: market_sql.BAND_BREAKOUTS,
    market.mean_crossovers: market_sql.MEAN_CROSSOVERS,
    market.forward_returns_by_zscore: market_sql.RETURNS_BY_SCORE_BAND,
    models.mean_reversion_fit: models_sql.MEAN_REVERSION,
}

SKEW_AWARE_PLANS = [
    ingest.dedup_consecutive,
    monitoring.stale_price_runs,
    anomalies.zscore_asof,
    anomalies.zscore_trailing,
    anomalies.robust_zscore,
    anomalies.zscore_wide,
    anomalies.anomaly_episodes,
    anomalies.alert_threshold_sweep,
    market.time_weighted_stats,
    market.max_drawdown,
    streams.stream_score_alerts,
]
WATERMARKED_PLANS = [
    streams.zscore_job,
    streams.stream_chain_job,
    streams.stream_closed_windows,
    streams.stream_late_drops,
    streams.stream_zscore_from_ticks,
    streams.stream_unmatched_ticks,
    streams.stream_feed_sessions,
]


def parametrize_plans(plans):
    return pytest.mark.parametrize("plan", plans, ids=lambda plan: plan.__name__)


@parametrize_plans(SQL_BY_PLAN)
def test_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, medium_dir, odd_dir, empty_dir, plan
):
    def compare_with_sql(data_dir: str) -> int:
        return assert_matches_sql(
            plan(spark.newSession(), data_dir), SQL_BY_PLAN[plan], data_dir
        )

    with ThreadPoolExecutor() as pool:
        sample, edge_case, empty = (
            pool.submit(compare_with_sql, d) for d in (medium_dir, odd_dir, empty_dir)
        )
    assert sample.result() > 0
    assert edge_case.result() > 0
    assert empty.exception() is None


@parametrize_plans(SKEW_AWARE_PLANS)
def test_matches_sql_with_skewed_groups(spark, odd_dir, tiny_groups, plan):
    assert assert_matches_sql(plan(spark, odd_dir), SQL_BY_PLAN[plan], odd_dir) > 0


@parametrize_plans(WATERMARKED_PLANS)
def test_matches_sql_at_and_before_epoch(spark, tmp_path, plan):
    data_dir = write_tables(tmp_path, **make_epoch_boundary_tables())
    assert assert_matches_sql(plan(spark, data_dir), SQL_BY_PLAN[plan], data_dir) > 0
