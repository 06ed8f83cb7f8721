"""Price metrics and trading signals."""

from pyspark.sql import DataFrame, SparkSession

from tickladder.analytics import prices, signals
from tickladder.analytics.clipping import compute_clipped_stats
from tickladder.plans import inputs


def resample_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's price to five seconds, forward-filling for under a minute."""
    return prices.forward_fill(inputs.ticks(spark, data_dir))


def time_weighted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted price mean and standard deviation per five-minute window."""
    return prices.compute_time_weighted_stats(inputs.ticks(spark, data_dir))


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute mean and standard deviation after iterative sigma clipping."""
    return compute_clipped_stats(inputs.ticks(spark, data_dir))


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 5th and 95th percentiles over one-hour sliding windows."""
    return prices.estimate_quantile_bands(inputs.ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility from one-minute returns."""
    return prices.compute_hourly_volatility(inputs.ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown."""
    return prices.compute_max_drawdown(inputs.ticks(spark, data_dir))


def lead_symbol_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the symbol with the most ticks."""
    return prices.compute_lead_symbol_betas(inputs.ticks(spark, data_dir))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-sigma bands around the five-minute mean and count the ticks outside them."""
    return signals.count_band_breakouts(inputs.ticks(spark, data_dir))


def mean_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between the one-minute and five-minute moving averages."""
    return signals.find_crossovers(inputs.ticks(spark, data_dir))


def forward_returns_by_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-minute forward returns by label and z-score band to test for mean reversion."""
    return signals.returns_by_score_band(inputs.ticks(spark, data_dir))
