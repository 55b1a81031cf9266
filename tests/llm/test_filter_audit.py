"""Tests for the filter audit against a brute-force reference that runs every filter permutation on each document."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from epiloom.llm.filter_audit import (
    FILTER_INTERACTIONS_SQL,
    audit_documents,
    audit_filters,
    filter_interactions,
    flag_documents,
    compute_shapley_weights,
)
from tests.llm import plain
from tests.llm.conftest import DOCUMENT_SCHEMA, generate_text
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    plain_shuffles,
    make_df,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    words = plain.split_words(text := text or "")
    lower_id_texts = [
        other_text or ""
        for other_id, other_text, *_ in rows
        if None not in (doc_id, other_id) and other_id < doc_id
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in lower_id_texts,
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def brute_force_audit(rows, labels):
    high_quality_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    flagged_docs = [
        (source or "", doc_id, get_failed_filters(doc_id, text, rows))
        for doc_id, text, _, source in rows
    ]
    report, shapley = [], Counter()
    for group_key in {source for source, *_ in flagged_docs}:
        group_docs = [
            (doc_id, failed)
            for source, doc_id, failed in flagged_docs
            if source == group_key
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                redundant = sum(filter_id in failed for _, failed in group_docs) - len(
                    removed
                )
                unique = sum(failed == {filter_id} for _, failed in group_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (high_quality_ids, toxic_ids)
                ]
                report.append(
                    (
                        group_key,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[group_key, filter_id] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in report)


@pytest.mark.parametrize("players", range(1, 8))
def test_least_squares_weights_match_shapley_formula_exactly(players):
    def expected_weight(player, coalition):
        num_others = (coalition & ~(1 << player)).bit_count()
        return Fraction(
            1 if coalition >> player & 1 else -1,
            players * math.comb(players - 1, num_others),
        )

    for player, row in enumerate(compute_shapley_weights(players)):
        assert row[1:] == [
            expected_weight(player, coalition) for coalition in range(1, 1 << players)
        ]


def test_audit_matches_brute_force_on_edge_cases(spark, odd_documents, odd_rows):
    # Synthetic texts at and just past each threshold, with every combination of filter failures.
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(100)]
    texts = [" ".join(vocab[:size]) for size in (49, 50)] + [
        "A" + "é" * size for size in (18, 19)
    ]
    texts += [" ".join(vocab[:size] + ["w0"] * (100 - size)) for size in (64, 65)]
    for _ in range(90):
        text = generate_text(rng.randrange(4), rng.choice([9, 60])) * rng.choice(
            [1, 2]
        ) + rng.choice(["", "", " #", "|"])
        texts.append(rng.choice([text, text, text.upper()]))
    extra_rows = [
        (100 + i, text, "en", rng.choice(["web", "", None, "news"]))
        for i, text in enumerate(texts)
    ]
    extra_rows += [(None, texts[0], "en", "web"), (100, texts[0], "en", "other source")]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id in [*range(170), 1, 105, None]
    ]
    documents = odd_documents.unionByName(
        make_df(spark, DOCUMENT_SCHEMA, extra_rows), allowMissingColumns=True
    )
    name_collision_df = documents.withColumns(
        dict.fromkeys(["part", "words", "quality", "toxic", "repeats"], lit(1))
    )
    audit = audit_documents(name_collision_df, make_df(spark, LABEL_SCHEMA, labels))
    assert sorted(audit.collect()) == brute_force_audit(odd_rows + extra_rows, labels)


def test_audit_accepts_custom_filters_and_treats_null_conditions_as_false(spark):
    df = make_df(
        spark,
        "failed int, counts string",
        [(1, None), (6, None), (None, None), (8, None), (2, None)],
    )
    failures = {"e": col("failed") % 2 == 0, "b": col("failed") > 5}
    assert sorted(
        row[1:] for row in audit_filters(df, failures, col("counts")).collect()
    ) == [
        ("be", 1, 3, 2, 0, 0, 2),
        ("be", 2, 2, 1, 2, 1, 4),
        ("eb", 1, 2, 3, 0, 1, 4),
        ("eb", 2, 2, 0, 2, 0, 2),
    ]
    with pytest.raises(ValueError, match="one character"):
        audit_filters(df, {"even": failures["e"]}, col("counts"))


def test_audit_handles_empty_documents_and_empty_labels(
    no_documents, odd_documents, no_labels
):
    assert audit_documents(no_documents, no_labels).collect() == []
    assert {
        row[-3:-1] for row in audit_documents(odd_documents, no_labels).collect()
    } == {(0, 0)}


def test_duplicate_texts_do_not_cause_partition_skew(spark, no_labels):
    documents = spark.range(4000).select(
        col("id").alias("doc_id"), lit("x").alias("text"), lit("s").alias("source")
    )
    with plain_shuffles(spark):
        duplicates = flag_documents(documents, no_labels).filter(col("copied"))
        assert (
            duplicates.count() == 3999 and largest_partition_fraction(duplicates) < 0.2
        )


def test_filter_interactions_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(FILTER_INTERACTIONS_SQL).to_arrow_table()
    assert_same_rows(filter_interactions(spark, small_dir), expected)
