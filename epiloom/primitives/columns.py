"""Schema-based helpers for selecting and transforming columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, nanvl, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    null = lit(None)
    return df.withColumns({name: nanvl(f"`{name}`", null) for name in float_cols})


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it. Spark does not
    inline generator output, so the expressions are wrapped in a generator that yields exactly one row.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *other_cols,
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )
