"""Statistical and machine learning models fitted to the tick archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickladder.models.bad_ticks import predict_bad_ticks
from tickladder.models.garch import fit_garch
from tickladder.models.levels import fit_mean_reversion, segment_price_levels
from tickladder.models.volatility import cluster_regimes, forecast_volatility
from tickladder.plans import inputs
from tickladder.plans.inputs import DEFAULT_CUTOFF


def mean_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's mean-reversion speed."""
    return fit_mean_reversion(inputs.ticks(spark, data_dir))


def price_level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's history into segments with a stable price level."""
    return segment_price_levels(inputs.ticks(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each symbol's one-minute returns."""
    return fit_garch(inputs.ticks(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast five-minute volatility from the cutoff onward, training on earlier data."""
    return forecast_volatility(inputs.ticks(spark, data_dir), cutoff)


def bad_tick_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict bad-tick probabilities from the cutoff onward, training on earlier review labels."""
    reviews = inputs.table(spark, data_dir, "tick_reviews")
    return predict_bad_ticks(inputs.ticks(spark, data_dir), reviews, cutoff)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster five-minute windows across all symbols into four regimes by volatility and trend."""
    return cluster_regimes(inputs.ticks(spark, data_dir))
