"""Labelled training samples, materialised once and reused across fits."""

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, log1p, xxhash64

from epiloom.domain import PANEL_KEY
from epiloom.models.design import CLASSIFICATION, feature_array, feature_vector
from epiloom.runtime import materialise

# Name of the feature vector column passed to MLlib.
VECTOR_COL = "_features"

# Sets of at least this size use ``boost_on_histograms``. Below it, Python task startup outweighs the savings.
LARGE_SET_SAMPLES = 500_000

# Small sets are partitioned across one machine's cores; large sets get enough partitions for each to fit in memory.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 250_000
_SMALL_SET_PARTITIONS = 8


@dataclass(frozen=True)
class TrainingSet:
    """Training data. ``rows`` has one row per sample, with its features, ``VECTOR_COL``, ``label`` and ``fold``.

    ``level`` names the feature used as a regressor's baseline, if any; see ``find_level_feature``. ``binned``
    caches the results of ``get_binned_dataset`` and is guarded by ``lock``.
    """

    rows: DataFrame
    features: Sequence[str]
    task: str
    fold_sizes: Sequence[int]
    level: str | None = None
    binned: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @property
    def spark(self) -> SparkSession:
        """The Spark session that ``rows`` belongs to."""
        return self.rows.sparkSession

    @property
    def folds(self) -> range:
        """The fold indices, including empty folds."""
        return range(len(self.fold_sizes))

    @property
    def learnt_label(self) -> Column:
        """The training target: the class or, for regression, ``log1p(label)`` minus the ``level`` feature, if any."""
        if self.task == CLASSIFICATION:
            return col("label")
        return log1p("label") - (feature_array([self.level])[0] if self.level else 0)

    def size(self, without_fold: int | None = None) -> int:
        """Return the number of samples, optionally excluding one fold."""
        return sum(
            size for fold, size in enumerate(self.fold_sizes) if fold != without_fold
        )


def build_training_set(
    samples: DataFrame,
    features: Sequence[str],
    task: str = CLASSIFICATION,
    fold: Column | None = None,
    folds: int = 1,
    keys: Sequence[str] = tuple(PANEL_KEY),
    level: str | None = None,
    keep: Sequence[str] = (),
) -> TrainingSet:
    """Materialise the samples that have a ``label``, leaving their features unchanged. ``fold`` is zero-based.

    MLlib samples rows by partition and position, so partitioning and sort order depend only on ``keys`` and the row
    count. This makes seeded fits reproducible on any cluster and for any input order. The input is read twice, first
    only to count it, so materialise it beforehand if it is expensive to compute. ``keep`` lists extra columns to
    retain, such as the label of a second model trained on the same samples.
    """
    labelled_df = (
        samples.withColumn("fold", lit(0) if fold is None else fold)
        .select(xxhash64(*keys).alias("_place"), *features, *keep, "label", "fold")
        .dropna(subset=["label", "fold"])
    )
    fold_sizes = list(
        labelled_df.agg(
            *[count_if(col("fold") == index) for index in range(folds)]
        ).first()
    )
    min_parallelism = min(
        math.ceil(sum(fold_sizes) / _MIN_PARTITION_ROWS), _SMALL_SET_PARTITIONS
    )
    n_partitions = max(
        1, min_parallelism, math.ceil(sum(fold_sizes) / _MAX_PARTITION_ROWS)
    )
    partitioned_df = (
        labelled_df.repartition(n_partitions, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )
    if sum(fold_sizes) < LARGE_SET_SAMPLES:
        training_df = materialise(
            partitioned_df.withColumn(VECTOR_COL, feature_vector(features))
        )
    else:
        # Keep the vectors lazy: boosting a large set does not need them, and they would double the data read per pass.
        training_df = materialise(partitioned_df).withColumn(
            VECTOR_COL, feature_vector(features)
        )
    return TrainingSet(training_df, list(features), task, fold_sizes, level)
