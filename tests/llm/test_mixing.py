"""Tests for source mixing: target sizes, upsampling and positions in the training stream."""

import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from epiloom.llm.mixing import (
    mix_documents,
    plan_mix,
    assign_schedules_round_robin,
    source_mix,
)
from tests.llm import plain
from tests.llm.conftest import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, make_df

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def assert_matches_default_weights(plan, texts):
    assert sorted(row.size for row in plan) == sorted(
        len(plain.split_words(text)) for text in texts
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = plain.compute_mix_targets(
        source_sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        max_doc_size = max(other.size for other in plan if other.source == row.source)
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_size / 2


def test_sampled_sizes_match_source_targets(spark, tiny_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    ]
    assert_matches_default_weights(source_mix(spark, tiny_dir).collect(), texts)


def test_small_source_shortfall_is_redistributed_regardless_of_row_order(spark):
    doc_counts = {"Z": 2, "a": 300, "b": 12, "é": 50, "😀": 40, None: 1}
    rows = [
        (n, "w " * (1 + n % 9), "en", source)
        for n, source in enumerate(Counter(doc_counts).elements())
    ]
    documents = make_df(spark, DOCUMENT_SCHEMA, rows)
    schedules = assign_schedules_round_robin(documents)
    plan = plan_mix(documents, schedules)
    assert_matches_default_weights(plan.collect(), [row[1] for row in rows])
    assert_same_rows(
        plan,
        plan_mix(make_df(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(5), schedules),
        tolerance=0,
    )


def test_positions_follow_schedule_inverse_cdf_and_determine_stream_order(spark):
    sources = ("late", "early", "unplanned")
    documents = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "two words", "en", sources[n % 3]) for n in range(300)],
    )
    schedules = make_df(
        spark, SCHEDULE_SCHEMA, [("late", [0.0, 2.0]), ("early", [4.0, 0.0, 0.0])]
    )
    plan = plan_mix(documents, schedules).collect()
    positions = {
        name: sorted(pos for row in plan if row.source == name for pos in row.positions)
        for name in sources
    }
    quantiles = [(i + 0.5) / 150 for i in range(150)]
    assert positions["late"] == pytest.approx([math.sqrt(q) for q in quantiles])
    assert positions["early"] == pytest.approx(
        [(1 - math.sqrt(1 - q)) / 2 for q in quantiles]
    )
    assert positions["unplanned"] == []

    expected_order = sorted((pos, row.doc_id) for row in plan for pos in row.positions)
    assert [row.doc_id for row in mix_documents(documents, schedules).collect()] == [
        doc_id for _, doc_id in expected_order
    ]


def test_mix_counts_all_edge_case_rows_and_preserves_columns(odd_documents, odd_rows):
    schedules = assign_schedules_round_robin(odd_documents)
    plan = plan_mix(odd_documents, schedules).collect()
    assert_matches_default_weights(plan, [row[1] for row in odd_rows])
    mixed = mix_documents(odd_documents, schedules).toArrow()
    assert mixed.column_names == odd_documents.columns
    assert sum(
        len(plain.split_words(text)) for text in mixed["text"].to_pylist()
    ) == sum(row.taken for row in plan)


def test_mix_counts_every_occurrence_of_heavily_duplicated_row(spark, monkeypatch):
    rows = [(n, "w " * (1 + n % 5), "en", "ab"[n % 2]) for n in range(60)] + [
        (99, "said again", "en", "a")
    ] * 30
    documents = make_df(spark, DOCUMENT_SCHEMA, rows)
    schedules = assign_schedules_round_robin(documents)
    plan = plan_mix(documents, schedules).collect()
    assert_matches_default_weights(plan, [row[1] for row in rows])

    monkeypatch.setattr("epiloom.llm.mixing.ROWS_PER_TASK", 2)
    assert sum(row.doc_id == 99 and row.taken > 0 for row in plan) > 2
    expected_order = sorted((pos, row.doc_id) for row in plan for pos in row.positions)
    mixed = mix_documents(documents.repartition(5), schedules).collect()
    assert [row.doc_id for row in mixed] == [doc_id for _, doc_id in expected_order]


def test_empty_input_produces_empty_mix(no_documents):
    assert (
        mix_documents(no_documents, assign_schedules_round_robin(no_documents)).count()
        == 0
    )


def test_rejects_negative_weight(spark, odd_documents):
    with pytest.raises(PySparkException, match="not negative"):
        plan_mix(odd_documents, make_df(spark, SCHEDULE_SCHEMA, [("web", [1.0, -1.0])]))
