"""Exact, linearly interpolated percentiles for data too large for a single task.

Spark's built-in ``percentile`` collects all distinct values of a group in one task's memory.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    log1p,
    percentile_approx,
    rint,
    signum,
    stack,
    when,
)

# Maximum number of buckets per value range in one pass, which bounds the data collected to the driver.
BUCKETS_PER_RANGE = 20_000
# The value range is unknown in the first pass, so it uses this many buckets per unit of log(1 + |value|).
_BUCKETS_PER_LOG_UNIT = 256


class _ValueRange(NamedTuple):
    """A column's value range ``[low, high]``. ``rows`` counts the values in it and ``below`` the smaller ones."""

    column: str
    low: float
    high: float
    rows: int
    below: int


def exact_percentiles(
    table: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    slots: int = BUCKETS_PER_RANGE,
) -> dict[str, list[float | None]]:
    """Compute table-wide percentiles of each column's non-missing values, or ``None`` if the column has none.

    A histogram locates the bucket containing each target rank. The next pass builds a finer histogram of that
    bucket alone, until it narrows to a single value. Two or three passes cover all columns and fractions, and
    only histograms are shuffled or collected. Materialise or cache the table if it is expensive to compute.
    """
    values_df = table.select(*[col(name).cast("double") for name in columns])
    full_ranges = {
        name: _ValueRange(name, -math.inf, math.inf, 0, 0) for name in columns
    }
    buckets = _split_ranges(
        values_df,
        {parent: _log_bucket(col(name)) for name, parent in full_ranges.items()},
    )
    counts = {
        name: sum(bucket.rows for bucket in buckets[parent])
        for name, parent in full_ranges.items()
    }
    ranks = {
        (name, fraction): fraction * (counts[name] - 1)
        for name in columns
        for fraction in fractions
    }
    initial_ranges = {
        (name, int_rank): full_ranges[name]
        for (name, _), rank in ranks.items()
        if counts[name]
        for int_rank in (math.floor(rank), math.ceil(rank))
    }
    values_by_rank = _find_values_at_ranks(values_df, initial_ranges, buckets, slots)

    def interpolate(name: str, rank: float) -> float | None:
        if not counts[name]:
            return None
        lower = values_by_rank[name, math.floor(rank)]
        upper = values_by_rank[name, math.ceil(rank)]
        return lower if lower == upper else lower + (rank % 1) * (upper - lower)

    return {
        name: [interpolate(name, ranks[name, fraction]) for fraction in fractions]
        for name in columns
    }


def approximate_percentiles(
    table: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    rank_error: float = 1e-4,
) -> dict[str, list[float | None]]:
    """Approximate ``exact_percentiles`` in one pass, to within ``rank_error * n`` ranks of each exact result."""
    sketches = [
        percentile_approx(name, list(fractions), math.ceil(1 / rank_error))
        for name in columns
    ]
    return {
        name: result or [None] * len(fractions)
        for name, result in zip(columns, table.agg(*sketches).first())
    }


def percentile_of_counts(
    fraction: float, value: str = "value", count: str = "n"
) -> Column:
    """Build a percentile aggregate over distinct values with cumulative counts from ``add_running_totals``."""
    rank = (col(f"{count}_total") - 1) * fraction
    lower = F.min(when(col(f"{count}_so_far") > floor(rank), col(value)))
    upper = F.min(when(col(f"{count}_so_far") > ceil(rank), col(value)))
    return when(lower == upper, lower).otherwise(
        lower + F.max(rank % 1) * (upper - lower)
    )


def _find_values_at_ranks(
    df: DataFrame,
    initial_ranges: Mapping[tuple[str, int], _ValueRange],
    buckets: Mapping[_ValueRange, list[_ValueRange]],
    slots: int,
) -> dict[tuple[str, int], float]:
    """Find the value at each ``(column, rank)``, given the range that contains it and that range's buckets."""
    ranges = dict(initial_ranges)
    while buckets:
        for (name, rank), value_range in ranges.items():
            if value_range in buckets:
                ranges[name, rank] = next(
                    bucket
                    for bucket in buckets[value_range]
                    if rank < bucket.below + bucket.rows
                )
        unresolved = {
            value_range
            for value_range in ranges.values()
            if value_range.low < value_range.high
        }
        buckets = _split_ranges(
            df,
            {
                value_range: _linear_bucket(value_range, slots)
                for value_range in unresolved
            },
        )
    return {key: value_range.low for key, value_range in ranges.items()}


def _log_bucket(value: Column) -> Column:
    return rint(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _linear_bucket(parent: _ValueRange, slots: int) -> Column:
    value = col(parent.column)
    return (
        value
        if parent.rows <= slots
        else rint((value - parent.low) / (parent.high - parent.low) * slots)
    )


def _split_ranges(
    df: DataFrame, bucket_exprs: Mapping[_ValueRange, Column]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each range into its non-empty buckets, in ascending order, with one pass over the table."""
    if not bucket_exprs:
        return {}
    stack_args = []
    for range_id, (parent, bucket_expr) in enumerate(bucket_exprs.items()):
        value = col(parent.column)
        stack_args += [
            lit(range_id),
            when(value.between(parent.low, parent.high), bucket_expr),
            value,
        ]
    histogram = (
        df.select(
            stack(lit(len(bucket_exprs)), *stack_args).alias("number", "slot", "value")
        )
        .filter(col("slot").isNotNull())
        .groupBy("number", "slot")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("n"),
        )
        .toArrow()
        .sort_by("low")
    )
    range_ids, low, high, counts = (
        histogram[name].to_numpy() for name in ("number", "low", "high", "n")
    )
    buckets = {}
    for range_id, parent in enumerate(bucket_exprs):
        in_range = range_ids == range_id
        rank_offsets = parent.below + np.cumsum(counts[in_range]) - counts[in_range]
        stats = zip(
            low[in_range].tolist(),
            high[in_range].tolist(),
            counts[in_range].tolist(),
            rank_offsets.tolist(),
        )
        buckets[parent] = [_ValueRange(parent.column, *fields) for fields in stats]
    return buckets
