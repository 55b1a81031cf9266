"""Window expressions over each district's weekly time series.

Lags and frames count rows, not calendar weeks. A panel has one row per district and week, so partition size is
bounded by the number of weeks regardless of panel size. All expressions share the same partitioning and ordering,
so any number of them costs a single shuffle and a single sort.
"""

from functools import cache

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    last,
    lead,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from epiloom.domain import DISTRICT_COL, WEEK_COL
from epiloom.functions.numeric import sum_columns, clip, z_score


@cache
def in_week_order() -> WindowSpec:
    """Return a window partitioned by district and ordered by week."""
    return Window.partitionBy(DISTRICT_COL).orderBy(WEEK_COL)


def trailing_window(window_size: int) -> WindowSpec:
    """Return a window over the last ``window_size`` rows, including the current row."""
    return in_week_order().rowsBetween(1 - window_size, 0)


def expanding_window(end_offset: int = 0) -> WindowSpec:
    """Return a window from the start of the series to ``end_offset`` rows before the current row."""
    return in_week_order().rowsBetween(Window.unboundedPreceding, -end_offset)


def full_series_window() -> WindowSpec:
    """Return an unbounded window per district. It stays ordered so Spark evaluates it with the other frames."""
    return in_week_order().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def series_lag(value: Column | str, offset: int) -> Column:
    """Return the value ``offset`` rows earlier, or null before the start of the series."""
    return F.lag(value, offset).over(in_week_order())


def series_lead(value: Column | str, offset: int) -> Column:
    """Return the value ``offset`` rows later, or null past the end of the series."""
    return lead(value, offset).over(in_week_order())


def series_row_number() -> Column:
    """Return the 1-based row number within the series."""
    return F.row_number().over(in_week_order())


def cumsum_rolling_mean(value: Column | str, window_size: int) -> Column:
    """Compute the rolling mean of non-null values as a difference of cumulative sums.

    Spark re-aggregates a sliding frame for every row, whereas this costs the same for any window size. Values
    must be finite and of moderate magnitude, or the subtraction loses precision.
    """
    total, count = F.sum(value), F.count(value)
    rolling_sum = total.over(expanding_window()) - coalesce(
        total.over(expanding_window(window_size)), lit(0.0)
    )
    return try_divide(
        rolling_sum,
        count.over(expanding_window()) - count.over(expanding_window(window_size)),
    )


def anomaly(value: Column, baseline: Column | None = None) -> Column:
    """Compute the z-score against the district's full series, or against its rows where ``baseline`` is true."""
    baseline_value = value if baseline is None else when(baseline, value)
    window = full_series_window()
    return z_score(
        value,
        avg(baseline_value).over(window),
        stddev_samp(baseline_value).over(window),
    )


def consecutive_true_count(condition: Column) -> Column:
    """Count consecutive true rows ending at the current row. Return 0 where the condition is false or null."""
    row_number = series_row_number()
    last_reset_row = F.max(when(condition, 0).otherwise(row_number)).over(
        expanding_window()
    )
    return row_number - last_reset_row


def rolling_slope(value: Column, window_size: int) -> Column:
    """Compute the rolling least-squares slope per row. Return null if the window has one row or contains a null.

    For evenly spaced points the slope is a fixed weighted sum of the values, so it only requires lags.
    """
    lagged_values = [value] + [series_lag(value, lag) for lag in range(1, window_size)]
    row_number = series_row_number()
    slope = lit(None).cast("double")
    for n in range(2, window_size + 1):
        weighted_sum = sum_columns(
            lagged_values[lag] * ((n - 1) / 2 - lag) for lag in range(n)
        )
        slope = when(row_number >= n, weighted_sum / (n * (n * n - 1) / 12)).otherwise(
            slope
        )
    return slope


def percent_change(value: Column, offset: int, low: float, high: float) -> Column:
    """Compute the percent change over ``offset`` rows, forward-filling nulls and clipping to ``[low, high]``.

    Any change from zero is an infinite percentage, so an increase maps to ``high`` and a decrease to ``low``.
    """
    current = last(value, ignorenulls=True).over(expanding_window())
    previous = last(value, ignorenulls=True).over(expanding_window(offset))
    from_zero = when(current > 0, high).when(current < 0, low)
    return when(previous == 0, from_zero).otherwise(
        clip((try_divide(current, previous) - 1) * 100, low, high)
    )
