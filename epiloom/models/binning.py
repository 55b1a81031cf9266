"""Encode a training set as blocks of bin indices, using one byte per feature per sample.

All random sampling runs in Spark with the same seeds as MLlib's boosting, so both use the same samples and cut points.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    explode,
    lit,
    rand,
    spark_partition_id,
    when,
)

from epiloom.functions.numeric import sum_columns
from epiloom.models.design import CLASSIFICATION, feature_array
from epiloom.models.training_set import TrainingSet
from epiloom.primitives.arrays import lists_to_matrix, matrix_to_lists
from epiloom.runtime import materialise, map_concurrently

MAX_BINS = 64

_CUT_SAMPLE_SIZE = 10_000
_BATCHES_PER_BLOCK = 10
# (min, max): the minimum avoids the overhead of tiny tasks, and the maximum limits the size of a cached partition.
_SAMPLES_PER_TASK = (500_000, 4_000_000)

_BLOCK_SCHEMA = "partition long, size long, block binary"


class BinnedDataset(NamedTuple):
    """A binned training set. ``cuts`` maps each held-out fold to the upper bin bounds of every feature.

    ``edges`` is the union of the cut points across folds. ``blocks`` stores each training partition as blocks of
    consecutive samples, with their folds, their labels and their features' bin indices relative to ``edges``.
    """

    cuts: dict[int | None, list[np.ndarray]]
    edges: list[np.ndarray]
    blocks: DataFrame


def learns_from(without_fold: int | None) -> Column:
    """Return a predicate that selects the training samples when ``without_fold`` is held out."""
    return lit(True) if without_fold is None else F.col("fold") != without_fold


def create_spark_rng(spark: SparkSession, seed: int):
    """Create a seeded instance of Spark's JVM random number generator."""
    return getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)


def get_binned_dataset(training_set: TrainingSet, seed: int) -> BinnedDataset:
    """Return the binned dataset shared by all fits. It is cached per seed, so only the first call scans the rows."""
    with training_set.lock:
        if seed not in training_set.binned:
            training_set.binned[seed] = _build_binned_dataset(training_set, seed)
        return training_set.binned[seed]


def build_binned_blocks(
    training_set: TrainingSet,
    without_folds: Sequence[int | None],
    trees: range,
    subsample: float,
    seed: int,
    keep_held_out: bool,
) -> RDD:
    """Build an RDD of ``(fit_idx, bins, labels, bag_masks)`` blocks for several fits in a single pass.

    ``bins`` has one row per feature. Bit i of a bag mask is set if the sample is in-bag for the i-th of at most 31
    ``trees``, and the sign bit marks a held-out sample. Each fit assigns a partition's masks to its own training
    samples in order.
    """
    cuts, edges, binned_df = get_binned_dataset(training_set, seed)
    bin_lookups = [
        [
            np.append(np.searchsorted(cut, edge), len(cut)).astype(np.uint8)
            for cut, edge in zip(cuts[fold], edges)
        ]
        for fold in without_folds
    ]

    def build_fit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = list(batches)
        partition_masks = np.concatenate(
            [np.empty(0, np.int32), *(batch["bags"].to_numpy() for batch in partition)]
        )
        remaining_masks = [partition_masks] * len(without_folds)
        for block in (
            block for batch in partition for block in batch["block"].drop_null()
        ):
            folds, labels, edge_indices = pickle.loads(block.as_buffer())
            for fit_idx, fold in enumerate(without_folds):
                train_idx = _training_indices(folds, fold)
                bag_masks = np.full(len(folds), -(2**31), np.int32)
                bag_masks[train_idx], remaining_masks[fit_idx] = np.split(
                    remaining_masks[fit_idx], [len(train_idx)]
                )
                row_idx = np.arange(len(folds)) if keep_held_out else train_idx
                bins = np.stack(
                    [
                        lookup.take(idx.take(row_idx))
                        for lookup, idx in zip(bin_lookups[fit_idx], edge_indices)
                    ]
                )
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(
                                (fit_idx, bins, labels[row_idx], bag_masks[row_idx])
                            )
                        ]
                    }
                )

    # Pad each block with null rows so that Spark generates one bag mask per sample.
    padded = concat(
        array("block"),
        array_repeat(lit(None).cast("binary"), (F.col("size") - 1).cast("int")),
    )
    bag_bits = [
        (rand(seed + tree + 1) < subsample).cast("int") * 2**bit
        for bit, tree in enumerate(trees)
    ]
    bagged_df = binned_df.select(explode(padded).alias("block")).withColumn(
        "bags", sum_columns(bag_bits)
    )
    blocks_df = bagged_df.mapInArrow(build_fit_blocks, "block binary").coalesce(
        _choose_task_count(training_set, without_folds)
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _training_indices(folds: np.ndarray, without_fold: int | None) -> np.ndarray:
    return (
        np.arange(len(folds))
        if without_fold is None
        else np.flatnonzero(folds != without_fold)
    )


def _choose_task_count(
    training_set: TrainingSet, without_folds: Sequence[int | None]
) -> int:
    n_samples = sum(map(training_set.size, without_folds))
    n_cores = training_set.spark.sparkContext.defaultParallelism
    min_samples, max_samples = _SAMPLES_PER_TASK
    return min(
        math.ceil(n_samples / min_samples),
        n_cores * math.ceil(n_samples / max_samples / n_cores),
    )


def _build_binned_dataset(training_set: TrainingSet, seed: int) -> BinnedDataset:
    unbinned_df = materialise(_build_sample_blocks(training_set))
    cuts = _find_cuts(training_set, unbinned_df, seed)
    edges = [
        np.unique(np.concatenate(feature_cuts)) for feature_cuts in zip(*cuts.values())
    ]
    index_dtype = np.min_scalar_type(max(map(len, edges)))

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition, folds, labels, values in _deserialise_blocks(batches):
            edge_indices = [
                np.searchsorted(edge, column).astype(index_dtype)
                for edge, column in zip(edges, values)
            ]
            yield _serialise_block(partition, folds, labels, edge_indices)

    return BinnedDataset(
        cuts, edges, materialise(unbinned_df.mapInArrow(bin_features, _BLOCK_SCHEMA))
    )


def _build_sample_blocks(training_set: TrainingSet) -> DataFrame:
    """Pack the samples into blocks of unbinned feature values. Class labels are mapped to -1 and 1."""
    n_features = len(training_set.features)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(batches, _BATCHES_PER_BLOCK):
            partition, folds, labels, values = (
                col.combine_chunks() for col in pa.Table.from_batches(group).columns
            )
            feature_columns = list(
                np.ascontiguousarray(lists_to_matrix(values, n_features).T)
            )
            yield _serialise_block(
                partition[0].as_py(),
                folds.to_numpy(),
                labels.to_numpy(),
                feature_columns,
            )

    label = (
        training_set.learnt_label * 2 - 1
        if training_set.task == CLASSIFICATION
        else training_set.learnt_label
    )
    fold = coalesce(
        *[when(F.col("fold") == fold_id, fold_id) for fold_id in training_set.folds],
        lit(-1),
    )
    columns = [
        spark_partition_id(),
        fold,
        label.cast("double"),
        feature_array(training_set.features),
    ]
    samples_df = training_set.rows.select(
        *[column.alias(f"_{idx}") for idx, column in enumerate(columns)]
    )
    return samples_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA)


def _serialise_block(
    partition: int, folds: np.ndarray, labels: np.ndarray, features: list[np.ndarray]
) -> pa.RecordBatch:
    block = pickle.dumps((folds, labels, features))
    return pa.record_batch(
        {"partition": [partition], "size": [len(folds)], "block": [block]}
    )


def _deserialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for partition, block in zip(batch["partition"].to_pylist(), batch["block"]):
            yield partition, *pickle.loads(block.as_buffer())


def _find_cuts(
    training_set: TrainingSet, exact: DataFrame, seed: int
) -> dict[int | None, list[np.ndarray]]:
    """Compute each fit's cut points from rows sampled by index, giving every partition an equal-length index range."""
    spark = training_set.spark
    n_features = len(training_set.features)
    train_sizes = {
        fold: training_set.size(fold)
        for fold in (None, *training_set.folds)
        if training_set.size(fold)
    }
    fractions = {
        fold: min(1.0, _CUT_SAMPLE_SIZE / size) for fold, size in train_sizes.items()
    }
    partition_sizes_df = exact.groupBy("partition").agg(F.sum("size").alias("size"))
    n_partitions, max_size = partition_sizes_df.agg(
        F.max("partition") + 1, F.max("size")
    ).first()

    def sample_row_ids(fraction: float) -> np.ndarray:
        ids_rdd = spark._jsc.sc().range(0, n_partitions * max_size, 1, n_partitions)
        sampled_rdd = ids_rdd.sample(
            False, fraction, create_spark_rng(spark, seed).nextInt()
        )
        sampled_ds = spark._jsparkSession.createDataset(
            sampled_rdd, getattr(spark._jvm, "org.apache.spark.sql.Encoders").LONG()
        )
        return DataFrame(sampled_ds.toDF(), spark).toArrow()["value"].to_numpy()

    def select_sampled_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offsets = dict.fromkeys(fractions, 0)
        for partition, folds, _, values in _deserialise_blocks(batches):
            for fit_idx, fold in enumerate(fractions):
                train_idx = _training_indices(folds, fold)
                local_idx = sampled_ids[fit_idx] - partition * max_size - offsets[fold]
                row_idx = train_idx[
                    local_idx[(local_idx >= 0) & (local_idx < len(train_idx))]
                ]
                offsets[fold] += len(train_idx)
                rows = matrix_to_lists(
                    np.column_stack([column[row_idx] for column in values])
                )
                yield pa.record_batch(
                    {"fit": np.full(len(row_idx), fit_idx), "values": rows}
                )

    sampled_ids = map_concurrently(spark, sample_row_ids, fractions.values())
    sample = exact.mapInArrow(
        select_sampled_rows, "fit long, values array<double>"
    ).toArrow()
    fit_indices = sample["fit"].to_numpy()
    matrix = lists_to_matrix(sample["values"].combine_chunks(), n_features)
    return {
        fold: [
            _quantile_cuts(column, fractions[fold] * size)
            for column in matrix[fit_indices == fit_idx].T
        ]
        for fit_idx, (fold, size) in enumerate(train_sizes.items())
    }


def _quantile_cuts(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoints that split a sample, zero-padded to ``expected_size``, into roughly equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 1e-9:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = np.cumsum(counts).tolist()
    cut_indices = []
    if len(midpoints) < MAX_BINS:
        return midpoints
    target_count = stride = expected_size / MAX_BINS
    for idx in range(len(midpoints)):
        if abs(cumulative_counts[idx] - target_count) < abs(
            cumulative_counts[idx + 1] - target_count
        ):
            cut_indices.append(idx)
            target_count += stride
    return midpoints[cut_indices]
