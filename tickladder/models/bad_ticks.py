"""Bad tick classifier, trained on reviewed ticks to separate price errors from real moves.

A bad tick deviates from the prices both before and after it, whereas after a real move the
subsequent prices stay at the new level.
"""

import logging
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions.times import HOUR_S, floor_time, add_seconds, seconds_between
from tickladder.operators.medians import sorted_array_median
from tickladder.operators.reach import block_time_window, replicate_to_blocks
from tickladder.operators.ticks import (
    deduplicate_by_tick_id,
    get_latest_verdicts,
    filter_positive_prices,
)
from tickladder.storage import checkpoint_reliably

logger = logging.getLogger(__name__)

_FEATURES = ["from_median", "from_nearest", "local_spread", "neighbours"]
_NEIGHBOURS_PER_SIDE = 3
_NEIGHBOUR_RADIUS_S = 300
# Relative price moves well below this size are indistinguishable to the model.
_NOISE_FLOOR = 1e-4


def predict_bad_ticks(
    ticks: DataFrame, reviews: DataFrame, train_until: datetime
) -> DataFrame:
    """Train on reviewed ticks before `train_until` and predict `bad_probability` from then on."""
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    ticks = filter_positive_prices(ticks)
    verdicts = checkpoint_reliably(get_latest_verdicts(reviews))
    before_cutoff = F.col("ts") < F.lit(train_until)
    train_ticks = ticks.filter(before_cutoff).join(verdicts, "tick_id", "left_semi")
    features_df = checkpoint_reliably(
        _compute_features(ticks.filter(~before_cutoff).unionByName(train_ticks), ticks)
    )
    labelled_df = checkpoint_reliably(_with_labels(features_df, verdicts))
    train_df = labelled_df.filter(before_cutoff)
    test_df = labelled_df.filter(~before_cutoff)
    scoring_df = features_df.filter(~before_cutoff)

    if not _has_both_classes(train_df):
        logger.warning(
            "The verdicts to learn from lack a class; all ticks are rated alike"
        )
        return scoring_df.select(
            "tick_id", "symbol", "ts", F.lit(0.5).alias("bad_probability")
        )
    estimator = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
    model = Pipeline(stages=[assembler, estimator]).fit(train_df)
    if _has_both_classes(test_df):
        auc = BinaryClassificationEvaluator().evaluate(model.transform(test_df))
        logger.info("Area under the ROC curve on the later verdicts: %.4f", auc)
    else:
        logger.info("The later verdicts lack a class, so the quality can't be measured")
    probability = vector_to_array("probability")[1].alias("bad_probability")
    return model.transform(scoring_df).select("tick_id", "symbol", "ts", probability)


def _has_both_classes(labelled_df: DataFrame) -> bool:
    return bool(labelled_df.agg(F.min("label") < F.max("label")).first()[0])


def _with_labels(ticks: DataFrame, verdicts: DataFrame) -> DataFrame:
    return ticks.join(verdicts, "tick_id").withColumn(
        "label", F.col("is_bad").cast("double")
    )


def _compute_features(target_ticks: DataFrame, all_ticks: DataFrame) -> DataFrame:
    """Compute features comparing each target tick's log price to nearby seconds in `all_ticks`."""
    derived_cols = {"second": floor_time("ts", 1), "level": F.log("price")}
    level = F.col("level")
    neighbour_levels = F.col("around")
    neighbours = [
        F.get(neighbour_levels, index) for index in range(2 * _NEIGHBOURS_PER_SIDE)
    ]

    def log_scale(distance: Column) -> Column:
        return F.log1p(F.coalesce(F.abs(distance), F.lit(0.0)) / _NOISE_FLOOR)

    features = (
        log_scale(level - sorted_array_median(neighbour_levels)),
        log_scale(F.least(*(F.abs(level - neighbour) for neighbour in neighbours))),
        # Exclude the highest and lowest neighbours, which may be bad ticks themselves.
        log_scale(
            F.get(neighbour_levels, F.size(neighbour_levels) - 2) - neighbours[1]
        ),
        F.size(neighbour_levels),
    )
    neighbours_df = _collect_neighbour_levels(all_ticks.withColumns(derived_cols))
    return (
        deduplicate_by_tick_id(target_ticks)
        .withColumns(derived_cols)
        .join(neighbours_df, ["second", "symbol"])
        .select(
            "tick_id",
            "symbol",
            "ts",
            *(f.alias(name) for name, f in zip(_FEATURES, features))
        )
    )


def _collect_neighbour_levels(ticks: DataFrame) -> DataFrame:
    """Collect the sorted log prices of neighbouring seconds as `around`, per symbol and second."""
    # Unlike the mean, the mid-range is unaffected by duplicate ticks.
    mid_range = (F.min("level") + F.max("level")) / 2
    per_second_df = ticks.groupBy("second", "symbol").agg(mid_range.alias("level"))
    # Shift `ts` back by the radius so that rows are replicated to the blocks on both sides.
    shifted_df = per_second_df.withColumn(
        "ts", add_seconds("second", -_NEIGHBOUR_RADIUS_S)
    )

    def get_neighbour_level(offset: int) -> Column:
        second, level = (
            F.lead(name, offset).over(block_time_window())
            for name in ("second", "level")
        )
        return F.when(
            F.abs(seconds_between("second", second)) <= _NEIGHBOUR_RADIUS_S, level
        )

    offsets = [n for n in range(-_NEIGHBOURS_PER_SIDE, _NEIGHBOURS_PER_SIDE + 1) if n]
    return (
        replicate_to_blocks(shifted_df, 2 * _NEIGHBOUR_RADIUS_S, HOUR_S)
        .withColumn(
            "around",
            F.sort_array(F.array_compact(F.array(*map(get_neighbour_level, offsets)))),
        )
        .filter(F.timestamp_seconds("block") == floor_time("second", HOUR_S))
        .select("symbol", "second", "around")
    )
