"""Helpers for building structs and avoiding repeated evaluation of expensive expressions.

Spark inlines an expression wherever it is referenced, including in pushed-down filters.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that downstream filters don't re-evaluate them."""
    return df.select("*", F.inline_outer(F.array(named_struct(**columns))))
