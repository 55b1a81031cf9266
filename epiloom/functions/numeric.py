"""Numeric column expressions that preserve missing values.

Spark orders NaN above every number, and ``greatest`` and ``least`` skip nulls, so naive expressions
silently turn a missing value into a real one. The library always represents missing values as null.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    nanvl,
    signum,
    try_divide,
    when,
)

# Added to denominators such as the standard deviation to avoid division by zero on a constant series.
EPSILON = 1e-9


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(value, lit(None))


def clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip a value to the given bounds, preserving nulls."""
    lower_clipped = greatest(value, lit(low))
    return when(
        value.isNotNull(),
        lower_clipped if high is None else least(lower_clipped, lit(high)),
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def row_mean(column_names: Sequence[str]) -> Column:
    """Return the row-wise mean of the columns, ignoring nulls. The result is null if all of them are null."""
    total = sum_columns(coalesce(name, lit(0.0)) for name in column_names)
    return try_divide(
        total, sum_columns(isnotnull(name).cast("int") for name in column_names)
    )


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Compute the z-score. It is exactly 0 when ``stddev`` is 0, regardless of rounding error in the mean."""
    return (value - mean) * signum(stddev) / (stddev + EPSILON)


def is_out_of_range(value: Column, low: Column | float, high: Column | float) -> Column:
    """Check whether a value is outside ``[low, high]``. Null and NaN yield false; the result is never null."""
    return coalesce(~value.between(low, high) & ~isnan(value), lit(False))


def null_if_out_of_range(value: Column, low: float, high: float) -> Column:
    """Replace NaN and values outside ``[low, high]`` with null."""
    return when(value.between(low, high), value)


def incidence_per_100k(cases: Column | str, population: Column | str) -> Column:
    """Return cases per 100,000 people, floored at 0, or null if the population is 0."""
    return clip(try_divide(cases, population) * 100_000, 0.0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true, as an array in ascending order."""
    names = array(*[when(conditions[name], name) for name in sorted(conditions)])
    return array_compact(names.cast("array<string>"))


def sum_count_array(counts: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
