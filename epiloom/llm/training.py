"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and an Adam optimiser."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from epiloom.runtime import get_shared_dir

MAX_CLASSES = 1_000

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a classifier's training sample."""

    rows: int = 20_000
    text_bytes: int = 16_000_000


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame | None, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Return a stratified sample of untruncated texts within ``limits``, as ``(digest, text, label, weight)``.

    ``label_col`` is joined from ``labels`` on ``doc_id``, or read from ``documents`` if ``labels`` is ``None``.
    Unlabelled rows are dropped and texts are deduplicated. Classes are sampled equally as far as their sizes allow,
    so that a rare class in a huge table is still represented; ``weight`` is the number of distinct texts that a row
    represents. Sampling is deterministic, based on the text hash ``digest``. Rows are selected by hash and size
    first, so only the sampled texts are ever shuffled.
    """
    spark = documents.sparkSession
    get_shared_dir(spark)
    text = coalesce("text", lit(""))
    metadata_cols = xxhash64(text).alias("digest"), octet_length(text).alias("bytes")
    if labels is None:
        metadata = documents.select(label_col, *metadata_cols)
    else:
        valid_labels = (
            labels.select("doc_id", label_col)
            .filter(col(label_col).isNotNull())
            .distinct()
        )
        metadata = documents.select("doc_id", *metadata_cols).join(
            valid_labels, "doc_id"
        )
    candidates = (
        metadata.select("digest", "bytes", col(label_col).alias("label"))
        .filter(col("label").isNotNull())
        .distinct()
        .checkpoint()
    )

    class_sizes = dict(
        candidates.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} classes")
    if not class_sizes:
        return candidates.select(
            "digest", lit("").alias("text"), "label", lit(1.0).alias("weight")
        )

    # The k-th text of every class gets a rank of about k, so the lowest ranks are balanced across classes.
    class_size = create_map(
        *[lit(entry) for pair in class_sizes.items() for entry in pair]
    )[col("label")]
    approx_rank = shiftrightunsigned("digest", 11) / 2**53 * class_size
    sampled_rows = []
    remaining_bytes = limits.text_bytes
    for row in (
        candidates.orderBy(approx_rank, "digest", "label").limit(limits.rows).collect()
    ):
        if row.bytes <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row.bytes
    sampled_counts = Counter(row.label for row in sampled_rows)
    columns = {
        "digest": [row.digest for row in sampled_rows],
        "label": [row.label for row in sampled_rows],
        "weight": [
            class_sizes[row.label] / sampled_counts[row.label] for row in sampled_rows
        ],
    }
    schema = candidates.select("digest", "label", lit(1.0).alias("weight")).schema
    sampled_keys = spark.createDataFrame(pa.table(columns), schema)
    return (
        documents.select(xxhash64(text).alias("digest"), text.alias("text"))
        .join(broadcast(sampled_keys), "digest")
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )


def minimise_with_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Run Adam (Kingma and Ba 2015) with gradient clipping and learning rate decay to zero over the second half."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        gradients = gradient_fn(weights)
        gradient_norm = float(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients.values()))
        )
        step_size = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for name, gradient in gradients.items():
            gradient = gradient / max(1.0, gradient_norm / 5)
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                step_size * first_moments[name] / (1 - 0.9**step) / denominator
            )
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
