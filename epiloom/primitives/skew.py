"""Joins and running totals that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from epiloom.runtime import ROWS_PER_TASK, materialise

# Keys outside the largest 10,000 hold under 0.01% of the rows each, so they are joined without salting.
MAX_HOT_KEYS = 10_000


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the keys too large for one task and their number of salt buckets (``_shares``), with a broadcast hint."""
    hot_keys = (df.groupBy(*keys).count() if key_counts is None else key_counts).filter(
        col("count") > rows_per_task
    )
    top_keys = hot_keys.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    return broadcast(
        top_keys.select(*keys, ceil(col("count") / rows_per_task).alias("_shares"))
    )


def add_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    rows_per_task: int,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both tables, spreading a hot key's rows over buckets and replicating its lookup rows to each.

    The salt is a hash of ``id_cols``, so it is deterministic across task retries.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys, rows_per_task, key_counts)
    num_salts = coalesce("_shares", lit(1))
    row_hash = xxhash64(*id_cols)
    has_null_key = array_contains(array(*[isnull(key) for key in keys]), True)
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    salted_df = df.join(hot_keys, keys, "left").withColumn("_salt", salt)
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.drop("_shares"), salted_lookup.drop("_shares")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    ``df`` is evaluated a second time to count rows per key, unless ``key_counts`` bounds each key's ``count``.
    """
    salted_df, salted_lookup = add_salt(
        df, lookup, keys, id_cols, rows_per_task, key_counts
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count_cols: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``<count>_so_far`` (current row included) and ``<count>_total`` within groups of any size.

    ``order`` must be unique within a group, and no key may be null. A window would send a whole group through
    one task. Instead the rows are range-partitioned evenly, and each partition's running total is offset by
    the totals of the preceding partitions. Pass an upper bound on the group size as ``largest_group`` if it
    is known; when such a group fits in one task, a plain window is used.
    """
    if largest_group is not None and largest_group <= ROWS_PER_TASK:
        return _add_window_totals(df, keys, order, count_cols)

    # Range boundaries are sampled, so materialise the rows to keep their partition assignment stable.
    partitioned = materialise(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    range_key = [*keys, "_range"]
    range_totals = partitioned.groupBy(*range_key).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = _add_window_totals(range_totals, keys, ["_range"], count_cols).select(
        *range_key,
        *[
            (col(f"{name}_so_far") - col(name)).alias(f"{name}_so_far")
            for name in count_cols
        ],
        *[f"{name}_total" for name in count_cols],
    )
    range_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(range_window)
        for name in count_cols
    }
    return partitioned.join(offsets, range_key).withColumns(totals).drop("_range")


def _add_window_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence, count_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, 0),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for name in count_cols
            for suffix, frame in frames.items()
        }
    )
