"""Deduplicate feeds with resent and revised rows, keeping the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Rows with the same key and version must be identical.

    This uses an aggregation rather than a window, so map-side partial aggregation reduces duplicates to one row
    per task before the shuffle. Each column is aggregated separately, so Spark can prune unused ones at the scan.
    """
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    latest_values = [max_by(name, version_col).alias(name) for name in value_cols]
    return (
        df.groupBy(*keys)
        .agg(F.max(version_col).alias(version_col), *latest_values)
        .select(*df.columns)
    )
