"""Floating-point checks and the z-score expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standard deviation at or below this value indicates a flat price, which gets a z-score of 0.
FLAT_STDDEV_THRESHOLD = 0.0001
# A z-score is extreme if its absolute value is at or above this threshold.
EXTREME_SCORE_THRESHOLD = 3.0


def is_finite(value: Column | str) -> Column:
    """Check that `value` is not infinite or NaN (which Spark orders above infinity); null if null."""
    return F.abs(value) < float("inf")


def zscore(price: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of `price` for the given mean and standard deviation.

    A near-zero or null `stddev` yields 0 regardless of the price; a NaN `stddev` yields NaN.
    """
    return F.when(stddev > FLAT_STDDEV_THRESHOLD, (price - mean) / stddev).otherwise(
        0.0
    )


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
