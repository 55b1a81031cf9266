"""Test phrase mining against a brute-force n-gram count."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from epiloom.llm.phrases import (
    COLLOCATIONS_SQL,
    collocations,
    count_stripes,
    dice_score,
    get_top_phrases,
    mine_phrases,
)
from tests.llm.conftest import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, make_df


def count_phrases(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    return counts


def brute_force_phrases(rows, min_count, max_words=4):
    phrases = []
    for lang, freq in count_phrases(rows, max_words).items():
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words: count
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for words, count in candidates.items()
            for length in range(2, len(words))
            for subphrase in zip(*(words[offset:] for offset in range(length)))
            if 100 * count >= 80 * freq[subphrase]
        }
        for words in candidates.keys() - subsumed:
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (2_000_000 * freq[words] // (split[1] + split[2]), *split)
                for split in splits
            )
            phrases.append(
                (lang, " ".join(words), freq[words], left, right, total_words, score)
            )
    return sorted(phrases)


@pytest.fixture(scope="module")
def chatter():
    """Generate documents with a small vocabulary and varied separators, so long phrases repeat, overlap and tie."""
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "梦",
        "new york",
        "New York City",
        "la la la",
        "x\x1cy",
        "no break",
        "\x00",
    ]
    separators = [" "] * 14 + [
        "\t",
        "  ",
        ".",
        ", ",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]

    def make_text():
        return "".join(
            rng.choice([*words, f"r{rng.random()}"]) + rng.choice(separators)
            for _ in range(90)
        )[:-1]

    return [
        (100 + i, make_text(), rng.choice(["en", "en", "", "und", None]), "web")
        for i in range(60)
    ]


@pytest.mark.parametrize(
    ("min_count", "max_words", "counting"),
    [
        (3, 4, {}),
        (4, 4, {"block_bytes": 211, "max_filter_cells": 2}),
        (1, 2, {}),
        (2, 5, {"block_bytes": 5000}),
    ],
)
def test_edge_case_rows_match_brute_force(
    spark, odd_documents, odd_rows, chatter, min_count, max_words, counting
):
    documents = odd_documents.unionByName(
        make_df(spark, DOCUMENT_SCHEMA, chatter), allowMissingColumns=True
    ).coalesce(3)
    conflicting_df = documents.withColumns(
        dict.fromkeys(["phrase", "prefix", "a", "n"], lit(0))
    )
    mined = mine_phrases(conflicting_df, min_count, max_words, **counting).collect()
    assert sorted(mined) == brute_force_phrases(
        odd_rows + chatter, min_count, max_words
    )
    assert {row.phrase.count(" ") + 1 for row in mined} == set(range(2, max_words + 1))


def test_hot_prefix_is_split_into_bands_that_sum_to_its_frequency(spark):
    rows = [
        (doc_id, " ".join(f"the w{i}" for i in range(300)) + ", the", "en", "web")
        for doc_id in range(2)
    ]
    bands = (
        count_stripes(make_df(spark, DOCUMENT_SCHEMA, rows), 2, 2)
        .filter(col("prefix") == "the")
        .collect()
    )
    assert (
        sum(band.total for band in bands) == 602
        and max(len(band.extensions) for band in bands) < 50
    )
    assert sorted(word for band in bands for word in band.extensions) == sorted(
        f"w{i}" for i in range(300)
    )


def test_subsumption_requires_longer_candidate_with_80_percent_of_occurrences(spark):
    texts = (
        ["a b c"] * 8
        + ["a b"] * 2
        + ["d e f"] * 7
        + ["e f"] * 2
        + ["g h i"] * 4
        + ["g h"]
    )
    documents = make_df(
        spark, DOCUMENT_SCHEMA, [(1, text, "en", None) for text in texts]
    )
    assert {row.phrase for row in mine_phrases(documents, min_count=5).collect()} == {
        "a b c",
        "d e f",
        "e f",
        "g h",
    }


def test_dice_score_is_exact_beyond_64_bits(spark):
    counts = [(2**62 - 1, 2**62, 2**63 - 1), (10**18, 10**18, 10**18 + 1), (1, 3, 4)]
    scores = (
        make_df(spark, "a long, l long, r long", counts)
        .select(dice_score("a", "l", "r"))
        .collect()
    )
    assert [row[0] for row in scores] == [
        2_000_000 * count // (left + right) for count, left, right in counts
    ]


def test_ties_are_broken_by_frequency_then_byte_order(spark):
    ranked = [
        ("en", "z z", 1, 9),
        ("en", "y y", 2, 5),
        ("en", "a ａ", 1, 5),
        ("en", "a 😀", 1, 5),
    ]
    phrases = make_df(
        spark,
        "lang string, phrase string, a long, score long",
        [*ranked[::-1], ("de", "b b", 1, 1)],
    )
    top_phrases = get_top_phrases(phrases, 3).orderBy("lang", "rank").collect()
    assert top_phrases == [
        ("de", "b b", 1, 1, 1),
        *[(*row, rank) for rank, row in enumerate(ranked[:3], 1)],
    ]


def test_handles_empty_input_and_rejects_invalid_max_words(no_documents):
    assert mine_phrases(no_documents).collect() == []
    with pytest.raises(ValueError, match="at least"):
        mine_phrases(no_documents, max_words=1)


def test_collocations_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(COLLOCATIONS_SQL).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(collocations(spark, small_dir), expected)
