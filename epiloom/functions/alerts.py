"""Column expressions for alert levels and risk drivers (the features that explain a score)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from epiloom.domain import ALERT_THRESHOLDS, Thresholds
from epiloom.functions.numeric import sum_columns, nan_to_null

TOP_DRIVER_COUNT = 3


def alert_level_rank(
    score: Column | str, thresholds: Thresholds = ALERT_THRESHOLDS
) -> Column:
    """Count the alert thresholds a score meets: 0 for a low or missing score, up to 3 for critical."""
    filled_score = coalesce(nan_to_null(score), lit(0.0))
    return sum_columns(
        (filled_score >= thresholds[level]).cast("int") for level in ALERT_THRESHOLDS
    )


def alert_level_name(rank: Column) -> Column:
    """Return the alert level name for a rank, or null for rank 0."""
    return get(lit(list(ALERT_THRESHOLDS)), rank - 1)


def alert_level(
    score: Column | str, thresholds: Thresholds = ALERT_THRESHOLDS
) -> Column:
    """Return the highest alert level whose threshold the score meets, or null for a low or missing score."""
    return alert_level_name(alert_level_rank(score, thresholds))


def filter_complete_drivers(drivers: Column | str) -> Column:
    """Drop entries with a null or NaN field from an ``array<struct<feature, contribution>>``."""
    return F.filter(
        drivers,
        lambda entry: entry.feature.isNotNull()
        & nan_to_null(entry.contribution).isNotNull(),
    )


def get_top_drivers(drivers: Column | str, count: int = TOP_DRIVER_COUNT) -> Column:
    """Return the top drivers by absolute contribution. Ties sort by feature name, then positive before negative."""

    def to_sort_key(entry: Column) -> Column:
        return struct(
            (-F.abs(entry.contribution)).alias("weakness"),
            entry.feature.alias("feature"),
            (entry.contribution < 0).alias("lowers_risk"),
            entry.contribution.alias("contribution"),
        )

    return F.slice(
        sort_array(transform(filter_complete_drivers(drivers), to_sort_key)), 1, count
    )


def get_top_driver_names(
    drivers: Column | str, count: int = TOP_DRIVER_COUNT
) -> Column:
    """Return the feature names from ``get_top_drivers``, or an empty array for null input."""
    return coalesce(
        get_top_drivers(drivers, count).feature, array().cast("array<string>")
    )
