"""Feed health reports and reconciliation checks between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from tickladder.analytics import audits, feed
from tickladder.operators import messages
from tickladder.plans import inputs
from tickladder.sources.tables import read_table

_TOPICS = ("tick_messages", "stats_messages", "zscore_messages")


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, skipped and published polls per collector and hour."""
    return feed.count_poll_outcomes(
        inputs.table(spark, data_dir, "poll_responses", spread=True)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the tick, statistics and z-score topics."""
    paths = {name: inputs.path(data_dir, name) for name in _TOPICS}
    topic_logs = {
        name: read_table(spark, path, "log_records") for name, path in paths.items()
    }
    return feed.find_missing_offsets(topic_logs)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages longer than 30 seconds, with the prices before and after each."""
    return feed.find_outages(inputs.ticks(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged prices lasting at least 30 seconds."""
    return feed.find_stale_prices(inputs.ticks(spark, data_dir))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-tick drops per symbol and window label under the default allowed lateness."""
    return feed.count_late_drops(inputs.ticks(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of tick arrival delay, for tuning the allowed lateness."""
    return feed.estimate_delay_quantiles(inputs.ticks(spark, data_dir))


def approx_distinct_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and timestamp counts per hour and day, for sizing state."""
    return feed.estimate_distinct_counts(inputs.ticks(spark, data_dir))


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored ticks, and unscored ticks by reason, per symbol and window label."""
    return audits.compute_score_coverage(inputs.ticks(spark, data_dir))


def reconcile_published_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published moving averages with those recomputed from the tick topic."""
    return audits.compare_published_means(
        *_read_ticks_and_stats_entries(spark, data_dir)
    )


def stale_stats_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure z-score inflation caused by scoring against statistics that were later revised."""
    return audits.compute_revision_bias(*_read_ticks_and_stats_entries(spark, data_dir))


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the store, counting missing, duplicate and mismatched scores."""
    entries = messages.score_entries(
        inputs.read_topic_records(spark, data_dir, "zscore_messages")
    )
    stored = inputs.stored_scores(spark, data_dir)
    routes = inputs.routes(spark, data_dir)
    return audits.compare_topic_with_store(entries, stored, routes)


def _read_ticks_and_stats_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        messages.decode_ticks(
            inputs.read_topic_records(spark, data_dir, "tick_messages")
        ),
        messages.stats_entries(
            inputs.read_topic_records(spark, data_dir, "stats_messages")
        ),
    )
