"""Reduce a table to a fingerprint or to one short vector, such as a matrix of sums or model weights."""

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. Null indicators are included because Spark's hashes skip nulls."""
    columns = [col(f"`{name}`") for name in df.columns]
    return xxhash64(*columns, *map(isnull, columns))


def compute_table_fingerprint(df: DataFrame) -> str:
    """Compute a short content hash of a table, independent of row order and file layout."""
    summary = df.agg(count("*"), F.sum(row_hash(df).cast("decimal(38, 0)"))).first()
    return hashlib.sha256(repr((df.columns, *summary)).encode()).hexdigest()[:16]


def aggregate_vectors(
    df: DataFrame,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    agg_func: Callable[[str], Column],
) -> np.ndarray:
    """Map each partition to equal-length vectors with ``map_func`` and aggregate them element-wise with ``agg_func``.

    The aggregation runs in Spark, so only one vector is collected regardless of the number of partitions.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vector in map_func(batches):
            yield pa.record_batch([np.arange(len(vector)), vector], ["place", "value"])

    partials = df.mapInArrow(map_partition, "place long, value double")
    aggregated = partials.groupBy("place").agg(agg_func("value").alias("value"))
    return aggregated.toArrow().sort_by("place")["value"].to_numpy()
