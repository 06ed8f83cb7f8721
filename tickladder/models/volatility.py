"""Forecasting and regime clustering models for five-minute volatility."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickladder.functions.times import DAY_S, HOUR_S, MICROS, floor_time, add_seconds
from tickladder.operators.medians import sorted_array_median
from tickladder.operators.reach import block_time_window, replicate_to_blocks
from tickladder.operators.ticks import EVENT_ORDER, filter_positive_prices
from tickladder.storage import checkpoint_reliably

logger = logging.getLogger(__name__)

WINDOW_S = 300
_MIN_WINDOW_TICKS = 10
_LOOKBACK_S = 6 * HOUR_S


def volatility_windows(ticks: DataFrame) -> DataFrame:
    """Compute `log_volatility` and `trend` for windows with enough ticks and a varying price."""
    tick = F.struct(*EVENT_ORDER, "price")
    price_range = F.max("price") - F.min("price")
    return (
        filter_positive_prices(ticks)
        .groupBy("symbol", floor_time("ts", WINDOW_S).alias("window_start"))
        .agg(
            F.log(F.stddev_samp("price") / F.avg("price")).alias("log_volatility"),
            F.try_divide(
                F.abs(F.max(tick)["price"] - F.min(tick)["price"]), price_range
            ).alias("trend"),
            ((F.count("*") >= _MIN_WINDOW_TICKS) & (price_range > 0)).alias("usable"),
        )
        .filter("usable")
        .drop("usable")
    )


def forecast_volatility(ticks: DataFrame, train_until: datetime) -> DataFrame:
    """Forecast each window's log volatility from `train_until` on, using earlier windows.

    A ridge regression predicts the change from the previous window. If the training set is empty,
    log a warning and fall back to the previous window's value.
    """
    examples, feature_cols = _build_forecast_examples(volatility_windows(ticks))
    examples = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        checkpoint_reliably(examples)
    )
    train_df = examples.filter(
        add_seconds("window_start", WINDOW_S) <= F.lit(train_until)
    )
    scoring_df = examples.filter(F.col("window_start") >= F.lit(train_until))
    if train_df.isEmpty():
        logger.warning(
            "No window to learn from; the forecast repeats the previous window"
        )
        scoring_df = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        estimator = LinearRegression(labelCol="change", regParam=0.01, solver="normal")
        scoring_df = estimator.fit(train_df).transform(scoring_df)
    predicted = (F.col("previous") + F.col("prediction")).alias("predicted")
    forecasts = scoring_df.select(
        "symbol", "window_start", "actual", "previous", predicted
    )
    logger.info("Volatility forecast: %s", evaluate_forecasts(forecasts).asDict())
    return forecasts


def evaluate_forecasts(forecasts: DataFrame) -> Row:
    """Return the RMSE of the forecasts and of a naive baseline that repeats the previous window."""
    rmse_exprs = {
        name: F.sqrt(F.avg((F.col(name) - F.col("actual")) ** 2))
        for name in ("predicted", "previous")
    }
    return forecasts.agg(
        F.count("*").alias("examples"),
        *(rmse.alias(f"{n}_rmse") for n, rmse in rmse_exprs.items()),
    ).first()


def cluster_regimes(
    ticks: DataFrame, num_regimes: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Run k-means on standardised volatility and trend; number regimes by ascending volatility."""
    windows = checkpoint_reliably(volatility_windows(ticks))
    if (window_count := windows.count()) < num_regimes:
        logger.warning(
            "Only %d windows; some of the %d regimes stay empty",
            window_count,
            num_regimes,
        )
    if window_count < 2:
        return windows.withColumn("regime", F.lit(0))
    assembler = VectorAssembler(inputCols=["log_volatility", "trend"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    features_df = Pipeline(stages=[assembler, scaler]).fit(windows).transform(windows)
    estimator = KMeans(k=num_regimes, maxIter=50, tol=0.01)
    models = (estimator.setSeed(seed).fit(features_df) for seed in range(num_restarts))
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    cluster_means = clustered_df.groupBy("prediction").agg(
        F.avg("log_volatility").alias("mean")
    )
    clusters_by_volatility = [
        row.prediction for row in cluster_means.orderBy("mean").take(num_regimes)
    ]
    regime = F.array_position(F.lit(clusters_by_volatility), F.col("prediction")) - 1
    return clustered_df.select(*windows.columns, regime.cast("int").alias("regime"))


def _build_forecast_examples(windows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return examples for windows that directly follow another, and the feature column names."""
    series_df = windows.withColumns(
        {"ts": F.col("window_start"), "actual": F.col("log_volatility")}
    )

    def lookback_window(seconds: int):
        return block_time_window().rangeBetween(-seconds * MICROS, -WINDOW_S * MICROS)

    lag_features = {
        "previous": F.max("actual").over(lookback_window(WINDOW_S)),
        "previous_trend": F.max("trend").over(lookback_window(WINDOW_S)),
        "recent": sorted_array_median(
            F.sort_array(F.collect_list("actual").over(lookback_window(4 * WINDOW_S)))
        ),
        "usual": sorted_array_median(
            F.sort_array(F.collect_list("actual").over(lookback_window(_LOOKBACK_S)))
        ),
    }
    # One bad tick can inflate a window's volatility; the excess barely predicts the next window.
    excess = F.greatest(F.col("previous") - F.col("usual") - 1, F.lit(0.0))
    examples = (
        replicate_to_blocks(series_df, _LOOKBACK_S, DAY_S)
        .withColumns(lag_features)
        .filter(F.col("at_home") & F.col("previous").isNotNull())
        .withColumns({"excess": excess, "change": F.col("actual") - F.col("previous")})
    )
    return examples, [*lag_features, "excess"]
