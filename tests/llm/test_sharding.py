"""Test the shuffle against its theoretical distributions and check shard invariants."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from epiloom.llm import sharding
from epiloom.llm.sharding import (
    build_communication_matrix,
    document_shards,
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.support import (
    largest_partition_fraction,
    plain_shuffles,
    get_physical_plan,
    recorded_plans,
    make_df,
)


def assert_goodness_of_fit(observed, expected):
    """Assert that Pearson's chi-squared statistic is less than about five standard deviations above its mean."""
    statistic = sum(
        (observed[outcome] - count) ** 2 / count for outcome, count in expected.items()
    )
    assert set(observed) <= set(expected) and statistic < len(expected) + 5 * math.sqrt(
        2 * len(expected)
    )


def assert_balanced_and_contiguous(rows, shards):
    expected = [
        (shard, slot)
        for shard in range(shards)
        for slot in range(len(range(shard, len(rows), shards)))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, draws, trials = [3, 0, 5, 4], 6, 20_000
    sample_col = sample_multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(draws), col("id")
    )
    observed = Counter(
        tuple(row[0]) for row in spark.range(trials).select(sample_col).collect()
    )
    outcomes = [
        outcome
        for outcome in np.ndindex(*(count + 1 for count in counts))
        if sum(outcome) == draws
    ]
    combinations = {
        outcome: math.prod(map(math.comb, counts, outcome)) for outcome in outcomes
    }
    assert_goodness_of_fit(
        observed,
        {
            outcome: trials * count / math.comb(sum(counts), draws)
            for outcome, count in combinations.items()
        },
    )


def test_hypergeometric_mean_and_variance_for_large_population(spark):
    population = 10**12
    successes = 3 * 10**11
    draws = 2000
    sample_col = sample_hypergeometric(
        lit(population), lit(successes), lit(draws).cast("long"), col("id")
    )
    mean, variance = (
        spark.range(2000)
        .select(sample_col.alias("n"))
        .agg(avg("n"), F.variance("n"))
        .first()
    )
    assert mean == pytest.approx(600, abs=2) and variance == pytest.approx(
        2000 * 0.3 * 0.7, rel=0.12
    )


@pytest.mark.parametrize("partitions", [1, 5, 300])
def test_matrix_marginals_match_partition_and_shard_sizes(spark, partitions):
    sizes = {3 * i: 4000 if i == 0 else 1 + i % 9 for i in range(partitions)}
    sizes_df = make_df(spark, "partition int, rows long", list(sizes.items()))
    matrix = dict(build_communication_matrix(sizes_df, shards=7, seed=1).collect())
    assert {partition: sum(counts) for partition, counts in matrix.items()} == sizes
    assert np.min(list(matrix.values())) >= 0
    assert np.sum(list(matrix.values()), axis=0).tolist() == [
        len(range(n, sum(sizes.values()), 7)) for n in range(7)
    ]


@pytest.mark.parametrize("rows_per_task", [500, 10**6])
def test_output_position_is_independent_of_input_position(spark, rows_per_task):
    rows = shuffle_into_shards(
        spark.range(24_000, numPartitions=6), 4, rows_per_task=rows_per_task
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    expected = {cell: 24_000 / 144 for cell in np.ndindex(12, 12)}
    assert_goodness_of_fit(
        Counter((row.id // 2000, 3 * row.shard + row.slot // 2000) for row in rows),
        expected,
    )
    input_buckets = [
        row.id // 2000 for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert_goodness_of_fit(Counter(zip(input_buckets, input_buckets[1:])), expected)


def test_seeded_shuffle_is_deterministic_with_or_without_broadcast(spark, monkeypatch):
    def run_shuffle(seed):
        return sorted(
            shuffle_into_shards(spark.range(500, numPartitions=3), 16, seed).collect()
        )

    baseline = run_shuffle(1)
    assert baseline != run_shuffle(2)
    monkeypatch.setattr(sharding, "MAX_BROADCAST_CELLS", 0)
    assert baseline == run_shuffle(1)


def test_single_shard_of_duplicate_rows_is_shuffled_without_skew(spark):
    duplicates_df = spark.range(6000, numPartitions=2).select(
        lit("the same").alias("text")
    )
    with plain_shuffles(spark):
        sharded_df = shuffle_into_shards(duplicates_df, 1, rows_per_task=100)
        assert largest_partition_fraction(sharded_df) < 0.3
        assert_balanced_and_contiguous(sharded_df.collect(), 1)
    assert "BroadcastHashJoin [partition" in get_physical_plan(sharded_df)


@pytest.mark.parametrize("shards", [3, 40])
def test_preserves_edge_case_rows_and_replaces_conflicting_columns(
    odd_documents, no_documents, shards
):
    conflicting_df = odd_documents.withColumns(
        dict.fromkeys(["shard", "slot", "partition", "origin"], lit("x"))
    )
    rows = shuffle_into_shards(conflicting_df, shards).collect()
    assert_balanced_and_contiguous(rows, shards)
    assert Counter(row[:-2] for row in rows) == Counter(
        map(tuple, conflicting_df.drop("shard", "slot").collect())
    )
    assert shuffle_into_shards(no_documents, shards).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        shuffle_into_shards(no_documents, 0)


def test_written_shards_contain_all_rows_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(1000, numPartitions=3), f"{tmp_path}/shards", 3, rows_per_task=100
    )
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert_balanced_and_contiguous(rows, 3)
    assert sorted(row.id for row in rows) == list(range(1000))
    for path in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(path).read()["slot"]) > 0).all()


def test_manifest_lists_all_documents_without_python_udfs(spark, small_dir):
    with recorded_plans(spark) as plans:
        rows = document_shards(spark, small_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    contents = {doc_id: (text or "").encode() for doc_id, text in texts}
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected) and {
        row.grown_shard for row in rows
    } == {None}
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "InArrow", "InPandas")
    )
