"""Exact k-nearest-neighbour join for rows that may have missing values in the compared columns.

The candidates are partitioned into compact regions of similar size, much as ``repartitionByRange`` does in one
dimension: boundaries are computed from a sample, and every row is then assigned to a region. Each query first
searches the region most likely to contain its neighbours. The k-th distance found there determines which other
regions could contain a closer candidate, and all of those are searched too, so the result is exact.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    flatten,
    get,
    lit,
    nanvl,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from epiloom.primitives.arrays import columns_to_matrix, split_into_lists
from epiloom.primitives.box_tree import NO_POINT, BoxTree, find_nearest_points
from epiloom.primitives.skew import add_salt
from epiloom.runtime import materialise, get_target_parallelism

# Limits on the rows one search task holds in memory. MAX_REGIONS bounds the size of the sample and the broadcast
# tree; if it makes regions too large for one task, they are searched in parts.
CANDIDATES_PER_TASK = 1_000_000
QUERIES_PER_TASK = 250_000
MAX_REGIONS = 32_768

_SAMPLE_PER_REGION = 64
# Searches are few and long-running, so use more partitions than cores to avoid hashing several to one partition.
_PARTITIONS_PER_CORE = 4


def find_nearest_candidates(
    queries: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    k: int,
    candidates_per_task: int = CANDIDATES_PER_TASK,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Find the k nearest candidates for each distinct query that has an eligible candidate.

    The ``nearest`` output column is an array of up to k ``struct<squared, candidate, value>``.

    Both tables hold ``columns`` as finite doubles, with NaN for missing values. Candidates also have an
    identifying struct ``candidate``. Queries also have ``needs``, the index of a column that must be non-missing
    in a candidate; that column is returned as ``value``. ``squared`` is defined by ``squared_distances``.
    """
    query_key = [*columns, "needs"]
    # At most k identical candidates can be selected. Spark also applies this limit before the shuffle.
    duplicate_rank = row_number().over(
        Window.partitionBy(*columns).orderBy("candidate")
    )
    pruned = candidates.select(
        *columns, "candidate", duplicate_rank.alias("copy")
    ).filter(col("copy") <= k)
    partitioned, tree, num_parts = _partition_candidates(
        materialise(pruned.drop("copy")), columns, candidates_per_task
    )

    def search(probes: DataFrame) -> DataFrame:
        return _search_regions(
            materialise(probes), partitioned, columns, k, num_parts, queries_per_task
        )

    def merge_top_k(matches: DataFrame) -> DataFrame:
        nearest = F.slice(sort_array(flatten(collect_list("nearest"))), 1, k)
        return matches.groupBy(*query_key).agg(nearest.alias("nearest"))

    unbounded = queries.select(*query_key).distinct().withColumn("limit", lit(math.inf))
    home_matches = materialise(
        merge_top_k(search(unbounded.withColumn("region", _home_region(tree, columns))))
    )
    bounded = home_matches.select(
        *query_key,
        coalesce(get("nearest", k - 1).squared, lit(math.inf)).alias("limit"),
    )
    other_matches = search(
        bounded.withColumn("region", explode(_neighbor_regions(tree, columns)))
    )
    return merge_top_k(
        home_matches.unionByName(other_matches).filter(size("nearest") > 0)
    )


def _partition_candidates(
    candidates: DataFrame, columns: Sequence[str], rows_per_task: int
) -> tuple[DataFrame, Broadcast, int]:
    """Add ``region`` and ``part``; also return the broadcast tree with exact region bounds and the number of parts."""
    spark = candidates.sparkSession
    num_candidates = candidates.count()
    num_regions = min(
        max(
            get_target_parallelism(spark), math.ceil(2 * num_candidates / rows_per_task)
        ),
        MAX_REGIONS,
    )
    sample_modulus = max(1, num_candidates // (num_regions * _SAMPLE_PER_REGION))
    sample = (
        candidates.filter(pmod(xxhash64("candidate"), lit(sample_modulus)) == 0)
        .select(*columns)
        .toArrow()
    )
    tree, _ = BoxTree.grow(columns_to_matrix(sample.columns), _SAMPLE_PER_REGION)
    broadcast_tree = spark.sparkContext.broadcast(vars(tree))

    @arrow_udf("long")
    def assign_region(*values: pa.Array) -> pa.Array:
        return pa.array(
            BoxTree(**broadcast_tree.value).leaf_of(columns_to_matrix(values))
        )

    partitioned = materialise(candidates.withColumn("region", assign_region(*columns)))
    coords = [nanvl(name, lit(None)) for name in columns]
    bound_aggs = [
        *map(F.min, coords),
        *map(F.max, coords),
        *[every(value.isNotNull()) for value in coords],
    ]
    region_ids, sizes, *bounds = (
        partitioned.groupBy("region").agg(count("*"), *bound_aggs).toArrow().columns
    )
    tree.enclose(region_ids.to_numpy(), *np.hsplit(columns_to_matrix(bounds), 3))
    num_parts = math.ceil(sizes.to_numpy().max(initial=1) / rows_per_task)
    part = pmod(xxhash64(lit("part"), "candidate"), lit(num_parts)).cast("int")
    return (
        partitioned.withColumn("part", part),
        spark.sparkContext.broadcast(vars(tree)),
        num_parts,
    )


def _home_region(tree: Broadcast, columns: Sequence[str]) -> Column:
    @arrow_udf("long")
    def find_home_region(required_axes: pa.Array, *values: pa.Array) -> pa.Array:
        return pa.array(
            BoxTree(**tree.value).promising_leaf(
                columns_to_matrix(values), required_axes.to_numpy()
            )
        )

    return find_home_region("needs", *columns)


def _neighbor_regions(tree: Broadcast, columns: Sequence[str]) -> Column:
    @arrow_udf("array<long>")
    def find_neighbor_regions(
        required_axes: pa.Array, limits: pa.Array, *values: pa.Array
    ) -> pa.Array:
        region_tree = BoxTree(**tree.value)
        points = columns_to_matrix(values)
        axes = required_axes.to_numpy()
        home_regions = region_tree.promising_leaf(points, axes)
        probes = [np.empty((2, 0), np.int64)]
        for region, rows in region_tree.leaves_within(points, axes, limits.to_numpy()):
            rows = rows[home_regions[rows] != region]
            probes.append(np.stack([rows, np.full(len(rows), region)]))
        query_indices, region_ids = np.hstack(probes)
        return split_into_lists(
            pa.array(region_ids[np.argsort(query_indices)]),
            np.bincount(query_indices, minlength=len(points)),
        )

    return find_neighbor_regions("needs", "limit", *columns)


def _search_regions(
    probes: DataFrame,
    candidates_df: DataFrame,
    columns: Sequence[str],
    k: int,
    num_parts: int,
    queries_per_task: int,
) -> DataFrame:
    """For each probe (a query-region pair), find the k nearest candidates below ``limit`` in each region part."""
    columns, query_key, group_key = (
        list(columns),
        [*columns, "needs"],
        ["region", "part", "_salt"],
    )
    probes = probes.withColumn("part", explode(sequence(lit(0), lit(num_parts - 1))))
    salted_probes, salted_candidates = add_salt(
        probes, candidates_df, ["region", "part"], query_key, queries_per_task
    )

    id_fields = candidates_df.schema["candidate"].dataType.names

    def search_region(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        # Sort to break ties between equidistant candidates deterministically.
        candidates = candidates.sort_by(
            [(pc.field("candidate", name), "ascending") for name in id_fields]
        )
        query_points, points = (
            columns_to_matrix(table.select(columns).columns)
            for table in (queries, candidates)
        )
        required_axes = queries["needs"].to_numpy()
        squared, knn_indices = find_nearest_points(
            query_points, required_axes, queries["limit"].to_numpy(), points, k
        )
        is_match = knn_indices != NO_POINT
        match_indices = knn_indices[is_match]
        match_counts = is_match.sum(axis=1)
        fields = {
            "squared": pa.array(squared[is_match]),
            "candidate": candidates["candidate"].combine_chunks().take(match_indices),
            "value": pa.array(
                points[match_indices, np.repeat(required_axes, match_counts)]
            ),
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return queries.select(query_key).append_column(
            "nearest", split_into_lists(matches, match_counts)
        )

    match_type = f"struct<squared: double, {candidates_df.schema['candidate'].simpleString()}, value: double>"
    schema = ", ".join(
        [
            *(f"{name} double" for name in columns),
            "needs int",
            f"nearest array<{match_type}>",
        ]
    )

    def repartition_and_group(df: DataFrame) -> GroupedData:
        # Both sides share lineage. toDF assigns new attribute ids to avoid ambiguous column references.
        num_partitions = _PARTITIONS_PER_CORE * get_target_parallelism(df.sparkSession)
        return (
            df.toDF(*df.columns)
            .repartition(num_partitions, *group_key)
            .groupBy(*group_key)
        )

    return (
        repartition_and_group(salted_probes)
        .cogroup(repartition_and_group(salted_candidates))
        .applyInArrow(search_region, schema)
    )
