"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from epiloom.primitives.skew import salted_join
from epiloom.runtime import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected ``edges (src, dst)``, with string or integer ids.

    The graph is contracted iteratively. Within each Arrow batch of edges, all connected nodes merge into the
    one with the lowest pseudo-random priority; the remaining edges form the next iteration's graph. Rehashing
    the priorities in every iteration shrinks any graph geometrically (Bögeholz et al. 2020, "In-database
    connected component analysis"). Edges are batched in id order, so ids that sort related nodes together
    need fewer iterations. Each component is labelled with the id of an arbitrary member node.
    """
    edges = materialise(edges.select("src", "dst"))
    mappings = []
    for iteration in count():
        mappings.append(
            materialise(
                _merge_components_per_batch(edges.orderBy("src", "dst"), iteration)
            )
        )
        edges = materialise(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping,
            components.toDF("component", "final"),
            ["component"],
            ["node"],
            "left",
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _merge_components_per_batch(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col).alias(f"{node_col}_priority")

    with_priorities = edges.select(
        "src", "dst", hash_priority("src"), hash_priority("dst")
    )
    id_type = edges.schema["src"].dataType.simpleString()
    batch_labels = with_priorities.mapInArrow(
        _label_batch_components, f"node {id_type}, component {id_type}"
    )
    min_label = F.min(struct(hash_priority("component"), "component"))
    return batch_labels.groupBy("node").agg(min_label["component"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = salted_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], ["src", "dst"]
        )
    endpoints = least("new_src", "new_dst").alias("src"), greatest(
        "new_src", "new_dst"
    ).alias("dst")
    return edges.filter(col("new_src") != col("new_dst")).select(*endpoints).distinct()


def _label_batch_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays([batch["src"], batch["dst"]]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[node_indices] = np.concatenate(
            [batch["src_priority"], batch["dst_priority"]]
        )
        priority_order = np.argsort(priorities)
        nodes = endpoints.dictionary.take(priority_order)
        src, dst = np.split(np.argsort(priority_order)[node_indices], 2)
        yield pa.record_batch(
            [nodes, nodes.take(find_component_labels(len(nodes), src, dst))],
            ["node", "component"],
        )


def find_component_labels(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its component. Nodes are indexed from 0."""
    root = np.arange(node_count)
    while np.any(root[src] != root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while np.any(root != root[root]):
            root = root[root]
    return root
