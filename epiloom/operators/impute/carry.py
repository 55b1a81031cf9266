"""Forward and backward filling of gaps in each district's weekly series."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from epiloom.domain import (
    CASE_COLUMNS,
    CLIMATE_COLUMNS,
    DISTRICT_COL,
    PANEL_KEY,
    WEEK_COL,
)
from epiloom.functions.numeric import sum_columns, matching_condition_names
from epiloom.functions.series import series_lag, series_lead
from epiloom.functions.weeks import mondays_between
from epiloom.operators.impute.chained import fill_by_chained_regression
from epiloom.primitives.columns import nan_as_null

MAX_FORWARD_FILL_ROWS = 4

# The longest gaps, in weeks, that the missing-data policy fills.
MAX_CLIMATE_GAP = 4
MAX_CASE_GAP = 2


def carry_values(
    panel: DataFrame, columns: Sequence[str], max_rows: int = MAX_FORWARD_FILL_ROWS
) -> DataFrame:
    """Forward-fill each value over at most ``max_rows`` rows, and backward-fill it over one.

    A long gap is therefore filled at both ends and stays null in the middle.
    """
    return _add_filled_columns(
        nan_as_null(panel), {name: name for name in columns}, max_rows
    )


def forward_fill_report(
    panel: DataFrame, columns: Sequence[str], max_rows: int = MAX_FORWARD_FILL_ROWS
) -> DataFrame:
    """Report each column's missing count before and after ``carry_values``, and the overall percentage still missing."""
    output_names = {name: f"{name}_after" for name in columns}
    comparison = _add_filled_columns(nan_as_null(panel), output_names, max_rows).select(
        *output_names, *output_names.values()
    )
    null_counts = comparison.agg(
        count("*").alias("_rows"),
        *[count_if(isnull(name)).alias(name) for name in comparison.columns],
    )
    remaining_nulls = sum_columns(col(f"{name}_after") for name in columns)
    stack_args = [
        value for name in columns for value in (lit(name), name, f"{name}_after")
    ]
    return null_counts.select(
        "_rows",
        remaining_nulls.alias("_remaining"),
        stack(lit(len(columns)), *stack_args).alias(
            "column_name", "missing_before", "missing_after"
        ),
    ).select(
        "column_name",
        "missing_before",
        "missing_after",
        try_divide(100.0 * col("missing_after"), "_rows").alias("residual_pct"),
        try_divide(100.0 * col("_remaining") / len(columns), "_rows").alias(
            "overall_residual_pct"
        ),
    )


def add_missing_weeks(panel: DataFrame) -> DataFrame:
    """Insert a row of nulls, flagged by ``week_added``, for each Monday missing from a district's series."""
    range_end = coalesce(date_sub(series_lead(WEEK_COL, 1), 1), col(WEEK_COL))
    exploded = panel.withColumn("_until", range_end).withColumn(
        "_monday", explode(mondays_between(col(WEEK_COL), col("_until")))
    )
    is_added = col("_monday") != col(WEEK_COL)
    value_cols = [
        when(~is_added, col(name)).alias(name)
        for name in panel.columns
        if name not in PANEL_KEY
    ]
    return exploded.select(
        DISTRICT_COL,
        col("_monday").alias(WEEK_COL),
        is_added.alias("week_added"),
        *value_cols,
    )


def apply_gap_policy(
    panel: DataFrame,
    climate_cols: Sequence[str] = CLIMATE_COLUMNS,
    case_cols: Mapping[str, str] = CASE_COLUMNS,
    max_climate_gap: int = MAX_CLIMATE_GAP,
    max_case_gap: int = MAX_CASE_GAP,
) -> DataFrame:
    """Forward-fill short gaps completely, and leave long gaps entirely null.

    Gaps are measured in calendar weeks, so missing weeks are added first. ``<climate column>_imputed`` is 1
    inside a long gap, where any value would have to be modelled. ``excluded_diseases`` lists the diseases
    whose case count is still missing and which must be excluded from training for that week.
    """
    gap_limits = {
        **dict.fromkeys(climate_cols, max_climate_gap),
        **dict.fromkeys(case_cols.values(), max_case_gap),
    }
    max_offset = max(max_climate_gap, max_case_gap)
    lag_cols = _preceding_rows(gap_limits, max_offset)
    lead_cols = _following_rows(gap_limits, max_offset)
    in_long_gap = {
        name: isnull(name)
        & (
            _count_consecutive_nulls(name, lag_cols)
            + 1
            + _count_consecutive_nulls(name, lead_cols)
            > limit
        )
        for name, limit in gap_limits.items()
    }
    filled_cols = {
        name: when(~in_long_gap[name], _nearest_non_null(name, lag_cols))
        for name in gap_limits
    }
    flag_cols = {
        f"{name}_imputed": in_long_gap[name].cast("int") for name in climate_cols
    }
    return (
        add_missing_weeks(nan_as_null(panel))
        .withColumns(lag_cols | lead_cols)
        .withColumns(filled_cols | flag_cols)
        .withColumn(
            "excluded_diseases",
            matching_condition_names(
                {disease: isnull(name) for disease, name in case_cols.items()}
            ),
        )
        .drop(*lag_cols, *lead_cols)
    )


def impute_leading_gaps(
    panel: DataFrame, climate_cols: Sequence[str] = CLIMATE_COLUMNS
) -> DataFrame:
    """Impute short leading climate gaps in the output of ``apply_gap_policy`` by chained regression.

    A leading gap has no earlier value to forward-fill. Long gaps stay null. The input is scanned several times.
    """
    masked_cols = {
        name: when(col(f"{name}_imputed") == 0, col(name)) for name in climate_cols
    }
    return fill_by_chained_regression(panel, climate_cols).withColumns(masked_cols)


def _add_filled_columns(
    panel: DataFrame, output_names: Mapping[str, str], max_rows: int
) -> DataFrame:
    """Add each column's forward- and backward-filled values under its output name."""
    neighbour_cols = _preceding_rows(output_names, max_rows) | _following_rows(
        output_names, 1
    )
    filled_cols = {
        output_name: _nearest_non_null(name, neighbour_cols)
        for name, output_name in output_names.items()
    }
    return (
        panel.withColumns(neighbour_cols).withColumns(filled_cols).drop(*neighbour_cols)
    )


def _preceding_rows(columns: Iterable[str], num_rows: int) -> dict[str, Column]:
    """Return the preceding rows as structs, nearest first. This is far cheaper than a window frame per column."""
    row_struct = struct(*columns)
    return {
        f"_before_{offset}": series_lag(row_struct, offset)
        for offset in range(1, num_rows + 1)
    }


def _following_rows(columns: Iterable[str], num_rows: int) -> dict[str, Column]:
    """Return the following rows as structs, nearest first."""
    row_struct = struct(*columns)
    return {
        f"_after_{offset}": series_lead(row_struct, offset)
        for offset in range(1, num_rows + 1)
    }


def _nearest_non_null(name: str, neighbour_cols: Iterable[str]) -> Column:
    """Return the column's value, falling back to its first non-null value in the neighbouring row structs."""
    return coalesce(
        f"`{name}`", *[f"{neighbour}.`{name}`" for neighbour in neighbour_cols]
    )


def _count_consecutive_nulls(name: str, neighbour_cols: Iterable[str]) -> Column:
    """Count the column's nulls in the neighbouring row structs, stopping at a non-null value or the series boundary."""
    stop_conditions = [
        isnull(neighbour) | isnotnull(f"{neighbour}.`{name}`")
        for neighbour in neighbour_cols
    ]
    return array_position(array(*stop_conditions, lit(True)), True) - 1
