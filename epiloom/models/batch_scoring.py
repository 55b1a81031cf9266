"""Batch scoring of boosted tree margins, avoiding MLlib's vector allocation for every row and model."""

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from epiloom.models.design import feature_array
from epiloom.models.histogram_trees import predict_leaf_indices
from epiloom.primitives.arrays import lists_to_matrix, matrix_to_lists


def trees_to_arrays(
    model: GBTClassificationModel | GBTRegressionModel,
    leaf_values: Sequence[Sequence[float]] | None,
) -> list[tuple]:
    """Convert each tree to arrays for ``predict_leaf_indices``. ``toDebugString`` lists every node in preorder."""
    forest = []
    tree_dumps = re.split(r"^ *Tree .*$", model.toDebugString, flags=re.MULTILINE)[1:]
    for tree_index, (tree_dump, weight) in enumerate(
        zip(tree_dumps, model.treeWeights, strict=True)
    ):
        parsed_nodes = re.findall(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree_dump
        )
        features = np.zeros(len(parsed_nodes), np.intp)
        left_children = np.arange(len(parsed_nodes))
        thresholds = np.full(len(parsed_nodes), np.inf)
        values = np.zeros(len(parsed_nodes))
        stack, leaves, depths = [0], [], [0]
        for feature, threshold, value in parsed_nodes:
            node = stack.pop()
            if value:
                values[node] = float(value) * weight
                leaves.append(node)
            else:
                features[node], thresholds[node], left_children[node] = (
                    int(feature),
                    float(threshold),
                    len(depths),
                )
                stack += [len(depths) + 1, len(depths)]
                depths += [depths[node] + 1] * 2
        if leaf_values is not None:
            values[leaves] = leaf_values[tree_index]
        forest.append((max(depths), features, thresholds, left_children, values))
    return forest


def predict_batch_margins(
    forests: Mapping[int, list[tuple]],
    features: Sequence[str],
    model_id_col: Column | None = None,
) -> Column:
    """Return an array of margins indexed by model ID. With ``model_id_col``, score each row with that model only."""
    score_all = model_id_col is None
    n_features = len(features)

    @arrow_udf("array<double>")
    def margins(model_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        requested_ids = model_ids.to_numpy(zero_copy_only=False)
        values = np.ascontiguousarray(lists_to_matrix(vectors, n_features).T)
        scores = np.zeros((max(forests) + 1, len(requested_ids)))
        for model_id, forest in forests.items():
            rows = np.flatnonzero((requested_ids == model_id) | score_all)
            inputs = values if score_all else values.take(rows, axis=1)
            scores[model_id, rows] = sum(
                tree[-1].take(predict_leaf_indices(tree, inputs)) for tree in forest
            )
        return matrix_to_lists(scores.T)

    return margins(
        lit(0) if score_all else model_id_col.cast("double"), feature_array(features)
    )
