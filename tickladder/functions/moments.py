"""Mergeable price summaries (partial aggregates) for building long windows from short ones.

A summary has six fields: `ticks` (row count), `weight` (count or total weight of non-null prices),
`mean`, `m2` (sum of squared deviations from the mean), `low` and `high`. Sums of squared prices
are never subtracted, because catastrophic cancellation would lose a standard deviation of 0.001
at a price of 60,000.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickladder.functions.numbers import is_finite

FIELDS = ("ticks", "weight", "mean", "m2", "low", "high")
SCHEMA = "struct<ticks bigint, weight bigint, mean double, m2 double, low double, high double>"

# Resolves a summary field by name: `F.col` for top-level columns, `column.getField` for a struct.
FieldGetter = Callable[[str], Column]


def summarize(price_col: str) -> list[Column]:
    """Return aggregate expressions that summarize a group's prices."""
    return [
        F.count("*").alias("ticks"),
        F.count(price_col).alias("weight"),
        F.avg(price_col).alias("mean"),
        (F.var_pop(price_col) * F.count(price_col)).alias("m2"),
        F.min(price_col).alias("low"),
        F.max(price_col).alias("high"),
    ]


def summarize_value(price: Column, weight: Column) -> list[Column]:
    """Return the summary columns for a single price with the given `weight`."""
    values = (F.lit(1), weight, price, F.lit(0.0), price, price)
    return [value.alias(name) for name, value in zip(FIELDS, values)]


def summarize_array(prices: Column) -> Column:
    """Summarize an array of finite prices as a struct."""
    size = F.size(prices).cast("long")

    def build_summary(mean: Column) -> Column:
        m2 = F.aggregate(
            prices, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        values = (size, size, mean, m2, F.array_min(prices), F.array_max(prices))
        return F.struct(*(value.alias(name) for name, value in zip(FIELDS, values)))

    return F.aggregate(
        prices,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: build_summary(total / size),
    )


def merge(
    only: Column | None = None,
    over: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> list[Column]:
    """Return aggregate expressions that merge a group's summaries, optionally filtered by `only`.

    Pass `over` to turn the aggregates into window functions.

    The between-group sum of squares for k summaries with weights w, means m and overall mean M is
    sum(w * (m - M)^2) = k * (cov(w * m, m) - M * cov(w, m)). Spark updates covariances from
    centered values, so this is as accurate as the built-in `stddev`, runs in a single pass and
    still supports map-side partial aggregation.
    """
    fields = (
        F.col(name) if only is None else F.when(only, F.col(name)) for name in FIELDS
    )
    ticks, weight, mean, m2, low, high = fields
    weighted_sum = weight * mean
    total_weight = over(F.sum(weight))
    overall_mean = over(F.sum(weighted_sum)) / total_weight
    between_group_m2 = over(F.count(mean)) * (
        over(F.covar_pop(weighted_sum, mean))
        - overall_mean * over(F.covar_pop(weight, mean))
    )
    return [
        over(F.sum(ticks)).alias("ticks"),
        total_weight.alias("weight"),
        overall_mean.alias("mean"),
        (over(F.sum(m2)) + F.greatest(between_group_m2, F.lit(0.0))).alias("m2"),
        over(F.min(low)).alias("low"),
        over(F.max(high)).alias("high"),
    ]


def merge_structs(*summaries: Column) -> Column:
    """Merge summary structs of finite prices within a row. Any struct may be null."""

    def sum_by(func: Callable[[Column], Column]) -> Column:
        return sum(F.coalesce(func(summary), F.lit(0)) for summary in summaries)

    weight = sum_by(lambda s: s["weight"])
    mean = F.try_divide(sum_by(lambda s: s["weight"] * s["mean"]), weight)
    return F.struct(
        sum_by(lambda s: s["ticks"]).alias("ticks"),
        weight.alias("weight"),
        mean.alias("mean"),
        sum_by(lambda s: s["m2"] + s["weight"] * (s["mean"] - mean) ** 2).alias("m2"),
        F.least(*(summary["low"] for summary in summaries)).alias("low"),
        F.greatest(*(summary["high"] for summary in summaries)).alias("high"),
    )


def average(field: FieldGetter = F.col) -> Column:
    """Return the mean price: exact if all prices are equal, null if there are none."""
    return F.when(field("low") == field("high"), field("low")).otherwise(field("mean"))


def deviation(field: FieldGetter = F.col, sample: bool = True) -> Column:
    """Return the standard deviation.

    The result is 0 if there are too few prices. Otherwise it is NaN if any price is non-finite,
    or exactly 0 if all prices are equal.
    """
    degrees_of_freedom = field("weight") - int(sample)
    return (
        F.when(degrees_of_freedom <= 0, 0.0)
        .when(~is_finite(field("low")) | ~is_finite(field("high")), float("nan"))
        .when(field("low") == field("high"), 0.0)
        .otherwise(F.sqrt(field("m2") / degrees_of_freedom))
    )


def price_stats(field: FieldGetter = F.col) -> list[Column]:
    """Return a summary's published statistics: `avg_price` and `std_price`."""
    return [average(field).alias("avg_price"), deviation(field).alias("std_price")]
