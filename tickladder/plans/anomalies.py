"""Alternative tick scoring methods and anomaly reports."""

from pyspark.sql import DataFrame, SparkSession

from tickladder.analytics import anomalies, signals, tick_scores
from tickladder.models.cusum import detect_drift
from tickladder.models.ewma import ewma_zscores
from tickladder.models.outliers import score_multivariate_outliers
from tickladder.plans import inputs


def zscore_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against the latest completed window of each label."""
    return tick_scores.compute_asof_zscores(inputs.ticks(spark, data_dir))


def zscore_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against exact trailing windows of 30 seconds to one hour."""
    return tick_scores.compute_trailing_zscores(inputs.ticks(spark, data_dir))


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against the median and MAD of the previous five-minute window."""
    return tick_scores.compute_robust_zscores(inputs.ticks(spark, data_dir))


def ewma_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against an exponentially weighted mean and variance."""
    return ewma_zscores(inputs.ticks(spark, data_dir))


def zscore_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each label's stored scores with a standard normal distribution."""
    return anomalies.compute_score_calibration(inputs.stored_scores(spark, data_dir))


def zscore_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the current scores of all six labels into columns at each scored timestamp."""
    return anomalies.align_scores_across_windows(inputs.stored_scores(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive extreme scores and their peaks."""
    return anomalies.find_anomaly_episodes(inputs.stored_scores(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by absolute score per day and label."""
    return anomalies.rank_extreme_symbols(inputs.stored_scores(spark, data_dir))


def market_wide_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous symbols per timestamp to separate market shocks from isolated anomalies."""
    return anomalies.compute_market_breadth(inputs.stored_scores(spark, data_dir))


def approx_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute score quantiles per symbol and label, for use as alert thresholds."""
    return anomalies.estimate_abs_score_quantiles(inputs.stored_scores(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per label and threshold, using tick reviews as ground truth."""
    reviews = inputs.table(spark, data_dir, "tick_reviews")
    return signals.evaluate_thresholds(inputs.ticks(spark, data_dir), reviews)


def cusum_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect sustained score drift that no single score reveals."""
    return detect_drift(inputs.stored_scores(spark, data_dir))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score per timestamp from the three shortest windows."""
    return score_multivariate_outliers(inputs.stored_scores(spark, data_dir))
