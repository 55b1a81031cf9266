"""Cross-validation folds and holdout splits. Randomness comes from seeded hashes of keys, never from row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from epiloom.domain import DISTRICT_COL, PANEL_KEY, SEED, WEEK_COL
from epiloom.primitives.skew import add_running_totals
from epiloom.runtime import get_target_parallelism

FOLDS = 5
BLOCK_KM = 50.0
HOLDOUT_MONTHS = 6

# The length of the equator bounds the width of any projected plane, and therefore the number of blocks.
_EQUATOR_KM = 40_075


def assign_district_folds(
    df: DataFrame,
    districts: DataFrame,
    num_folds: int = FOLDS,
    block_km: float = BLOCK_KM,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``block_id`` and ``fold`` of each known district in ``df``.

    Neighbouring districts share outbreaks, so splitting them between training and test would cause leakage.
    Districts are grouped into square blocks by centroid, and blocks are assigned to folds round-robin in hash order.
    """
    grid_coords = [
        floor(col(axis) / (block_km * 1000))
        for axis in ("centroid_x_m", "centroid_y_m")
    ]
    district_blocks = districts.select(
        DISTRICT_COL, concat_ws("_", *grid_coords).alias("block_id")
    )
    district_blocks = district_blocks.join(
        df.select(DISTRICT_COL).distinct(), DISTRICT_COL, "left_semi"
    )
    blocks = district_blocks.select("block_id").distinct().withColumn("blocks", lit(1))
    hash_order = [xxhash64(lit(seed), "block_id"), "block_id"]
    numbered = add_running_totals(
        blocks,
        [],
        hash_order,
        ["blocks"],
        largest_group=int((_EQUATOR_KM / block_km + 1) ** 2),
    )
    block_folds = numbered.select(
        "block_id", ((col("blocks_so_far") - 1) % num_folds).cast("int").alias("fold")
    )
    return district_blocks.join(block_folds, "block_id").select(
        DISTRICT_COL, "block_id", "fold"
    )


def add_spatial_folds(
    df: DataFrame,
    districts: DataFrame,
    num_folds: int = FOLDS,
    block_km: float = BLOCK_KM,
    seed: int = SEED,
) -> DataFrame:
    """Add ``block_id`` and ``fold`` from ``assign_district_folds``; both are null for districts without a boundary."""
    return df.join(
        assign_district_folds(df, districts, num_folds, block_km, seed),
        DISTRICT_COL,
        "left",
    )


def random_fold(
    num_folds: int = FOLDS, keys: Sequence[str] = tuple(PANEL_KEY), seed: int = SEED
) -> Column:
    """Return a pseudo-random fold for each row, for use when locations are unavailable."""
    return pmod(xxhash64(lit(seed), *keys), lit(num_folds)).cast("int")


def add_stratified_folds(
    df: DataFrame,
    label_col: str,
    num_folds: int,
    keys: Sequence[str] = tuple(PANEL_KEY),
    seed: int = SEED,
) -> DataFrame:
    """Drop unlabelled rows and add a ``fold``, such that fold sizes within each class differ by at most one row.

    Each class is ordered by a seeded hash of the unique ``keys`` and assigned to folds round-robin. The hash's leading
    bits split that order into buckets, whose rows are numbered independently and offset by the sizes of earlier buckets.
    This avoids sending a whole class to one task, and the folds depend on neither bucket count nor input partitioning.
    """
    bucket_bits = (4 * get_target_parallelism(df.sparkSession)).bit_length()
    key_hash = xxhash64(lit(seed), *keys)
    bucket_cols = [label_col, "_stretch"]
    bucketed = df.dropna(subset=label_col).withColumn(
        "_stretch", shiftright(key_hash, 64 - bucket_bits)
    )
    running_count = F.sum("count").over(
        Window.partitionBy(label_col).orderBy("_stretch")
    )
    offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - col("count")).alias("_before"))
    )
    numbered = bucketed.withColumn(
        "_turn",
        row_number().over(Window.partitionBy(*bucket_cols).orderBy(key_hash, *keys))
        - 1,
    )
    fold = ((col("_before") + col("_turn")) % num_folds).cast("int")
    return numbered.join(offsets, bucket_cols).select(
        *df.drop("fold").columns, fold.alias("fold")
    )


def holdout_cutoff(panel: DataFrame, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """Return a single row with ``cutoff``, the last day of the training period."""
    return panel.agg(add_months(F.max(WEEK_COL), -months).alias("cutoff"))


def add_temporal_split(panel: DataFrame, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """Add ``cutoff`` and ``split``, which is ``holdout`` for the table's latest months and ``train`` otherwise."""
    with_cutoff = panel.withColumn("cutoff", holdout_cutoff(panel, months).scalar())
    return with_cutoff.withColumn(
        "split", when(col(WEEK_COL) > col("cutoff"), "holdout").otherwise("train")
    )
