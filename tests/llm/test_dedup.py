"""Tests for exact and near-duplicate removal against SQL and brute-force references."""

import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64

from epiloom.llm.dedup import (
    EXACT_DUPLICATES_SQL,
    build_chunk_manifests,
    drop_exact_copies,
    drop_near_copies,
    exact_duplicates,
    find_exact_duplicates,
    find_near_duplicates,
    apply_dedup_decisions,
    build_similarity_edges,
    near_duplicates,
)
from epiloom.primitives.components import connected_components
from tests.llm import plain
from tests.llm.conftest import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_same_rows, make_df


def find_exact_duplicates_with_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents.select("doc_id", "text").toArrow())
        return connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()


def test_exact_duplicates_match_reference_sql(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert_same_rows(
        exact_duplicates(spark, small_dir), find_exact_duplicates_with_sql(documents)
    )


def test_exact_dedup_matches_reference_sql_on_edge_cases(odd_documents):
    expected = find_exact_duplicates_with_sql(odd_documents)
    assert_same_rows(find_exact_duplicates(odd_documents).drop("text_hash"), expected)
    deduplicated = drop_exact_copies(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        expected.filter(expected["kept"]).select(["doc_id"]),
    )


@pytest.mark.parametrize(
    "max_bytes", [16, 1 << 20], ids=["few collisions", "too many to broadcast"]
)
def test_resolves_chunk_hash_collisions(spark, max_bytes):
    texts = [
        generate_text(seed % 40, 8).replace(" ", " " * (1 + seed % 3))
        for seed in range(90)
    ]
    documents = make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    actual = find_exact_duplicates(
        documents, min_bytes=8, max_bytes=max_bytes, hash_bits=1
    )
    assert_same_rows(
        actual.drop("text_hash"), find_exact_duplicates_with_sql(documents)
    )


def test_insertion_changes_few_content_defined_chunks(spark):
    text = generate_text(5, 8000)
    manifests = build_chunk_manifests(
        make_df(spark, DOCUMENT_SCHEMA, [(1, text), (2, "inserted " + text)])
    )
    original, shifted = (row.recipe for row in manifests.collect())
    assert len(original) > 10 and len(set(original) - set(shifted)) <= 3


def test_near_duplicates_match_brute_force(spark, tiny_dir):
    texts = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in sorted(texts)}
    components = plain.hamming_components(set(fingerprints.values()), 2)
    canonical_ids = {}
    expected = [
        (n, f"{value:016x}", canonical_ids.setdefault(components[value], n))
        for n, value in fingerprints.items()
    ]
    assert sorted(near_duplicates(spark, tiny_dir).collect()) == expected and len(
        canonical_ids
    ) < len(texts)


@pytest.mark.parametrize(("radius", "group_size"), [(2, 10**6), (2, 40), (3, 1)])
def test_tiling_and_grouping_preserve_connected_components(spark, radius, group_size):
    rng = random.Random(radius)
    values = {0, 3, 2**64 - 1, 2**63 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(50):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            values.add(value)
    fingerprints = make_df(
        spark,
        "fingerprint long",
        list(zip(np.array(list(values), np.uint64).view(np.int64))),
    )
    edges = build_similarity_edges(
        fingerprints, radius, tile_size=8, group_size=group_size
    )
    components = {
        node % 2**64: component
        for node, component in connected_components(edges).collect()
    }
    pairs = {
        (components.get(value, ("alone", value)), expected)
        for value, expected in plain.hamming_components(values, radius).items()
    }
    assert (
        len(pairs)
        == len({actual for actual, _ in pairs})
        == len({expected for _, expected in pairs})
    )


def test_near_dedup_fingerprints_edge_cases_and_keeps_one_row_per_component(
    odd_documents, odd_rows
):
    actual = find_near_duplicates(odd_documents).collect()
    expected = [(doc_id, plain.simhash(text)) for doc_id, text, *_ in odd_rows]
    assert sorted(
        [(row.doc_id, row.fingerprint % 2**64) for row in actual], key=str
    ) == sorted(expected, key=str)
    assert {row.component_id for row in actual if row.fingerprint == 0} == {10}
    deduplicated = drop_near_copies(odd_documents).toArrow()
    assert deduplicated.column_names == odd_documents.columns
    assert sorted(map(plain.simhash, deduplicated["text"].to_pylist())) == sorted(
        {value for _, value in expected}
    )


@pytest.mark.parametrize("operator", [drop_exact_copies, drop_near_copies])
def test_empty_input_returns_no_rows(no_documents, operator):
    assert operator(no_documents).count() == 0


def test_exact_dedup_matches_python_reference(odd_documents, odd_rows):
    groups = defaultdict(list)
    expected = Counter()
    expected_retained = Counter()
    for doc_id, text, *_ in odd_rows:
        groups["".join(plain.split_words(text))].append((doc_id, text))
    for normalized_text, rows in groups.items():
        rows.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.update(
            (doc_id, rows[0][0], len(rows), rank == 0, digest)
            for rank, (doc_id, _) in enumerate(rows)
        )
        expected_retained[rows[0]] += 1
    assert (
        Counter(
            map(tuple, find_exact_duplicates(odd_documents).drop("text_hash").collect())
        )
        == expected
    )
    assert (
        Counter(
            map(
                tuple,
                drop_exact_copies(odd_documents).select("doc_id", "text").collect(),
            )
        )
        == expected_retained
    )


@pytest.mark.parametrize("filter_cells", [1, 4, 1 << 20])
def test_dedup_result_is_independent_of_filter_saturation(spark, filter_cells):
    rows = [(i or None, generate_text(i, 5), "key", "cell", "bits") for i in range(300)]
    schema = "doc_id long, text string, key string, cell string, bits string"
    documents = make_df(spark, schema, rows + rows[:20] * 3)
    is_kept = coalesce(col("doc_id") % 3 != 1, lit(True))
    decisions = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), is_kept.alias("kept")
    )
    assert_same_rows(
        apply_dedup_decisions(documents, decisions, filter_cells),
        documents.filter(is_kept).distinct(),
    )


def test_non_candidate_rows_are_not_shuffled(spark):
    documents = spark.range(400, numPartitions=4).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    decisions = documents.withColumns(
        {"text_hash": xxhash64("text"), "kept": col("doc_id") % 9 > 0}
    )
    doc_partitions = (
        apply_dedup_decisions(documents, decisions)
        .checkpoint()
        .select("doc_id", spark_partition_id())
    )
    assert list(map(tuple, doc_partitions.collect())) == [
        (doc_id, doc_id // 100) for doc_id in range(400) if doc_id % 9
    ]
