"""Test PII pattern matching against reference regexes, and the span tagger on held-out text."""

import hashlib
import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from epiloom.llm import pii
from epiloom.llm.pii import (
    merge_spans,
    find_pattern_spans,
    personal_data,
    train_span_tagger,
)
from tests.llm import plain
from tests.llm.conftest import generate_text
from tests.support import make_df

# All addresses and numbers in this file are synthetic.
FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "_",
    ".",
    " ",
    "-",
    "+",
    "(",
    "1",
    "0255",
    "256",
    "4111 1111",
    "11111111",
    "1.2.3",
    "é",
]


def generate_pii_value(seed: int) -> str:
    rng = random.Random(seed)
    card_prefix = f"4{rng.randrange(10**14):014d}"
    return [
        f"{generate_text(seed, 1).strip('.')}.{rng.randint(1, 99)}@mail{rng.randint(0, 9)}.example.com",
        ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        next(
            card_prefix + check_digit
            for check_digit in "0123456789"
            if plain.pattern_spans(card_prefix + check_digit)
        ),
        f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
    ][seed % 4]


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        f"{generate_text(n, 20)} {generate_pii_value(n)} {generate_text(-n, 20)} version {n % 9}.0 of {1900 + n % 99}."
        for n in range(400)
    ]
    texts = make_df(spark, "text string", [(text,) for text in texts])
    return train_span_tagger(texts.withColumn("spans", find_pattern_spans(col("text"))))


def tag_texts(spark, tagger, texts):
    df = make_df(spark, "number int, text string", list(enumerate(texts)))
    rows = (
        df.select("number", tagger.spans(col("text")).alias("spans"))
        .orderBy("number")
        .collect()
    )
    return [[tuple(span) for span in row.spans] for row in rows]


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    (spans,) = pii._match_patterns(pa.array([text])).to_pylist()
    assert [tuple(span.values()) for span in spans] == plain.pattern_spans(text)


def test_long_non_matching_inputs_run_in_linear_time():
    texts = ["a" * 500_000 + "@", "7" * 500_000 + ".1.1.1", "+1" + "(" * 500_000]
    assert pii._match_patterns(pa.array(texts)).to_pylist() == [[], [], []]


def test_job_preserves_pattern_matches_and_does_not_tag_plain_prose(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        expected = plain.pattern_spans(texts[row.doc_id])
        serialised = [":".join(map(str, span)) for span in expected]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in pii.PII_KINDS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialised).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialised
        ] == serialised
        assert row.spans == "" or any(map(str.isdigit, texts[row.doc_id]))


def test_tagger_detects_unseen_spans_across_window_boundaries(spark, tagger):
    prefixes = [
        (generate_text(n, 200)[: pii.WINDOW_CORE - n % 40].strip() + " ")
        for n in range(160)
    ]
    texts = [
        f"{prefix}{generate_pii_value(1000 + n)} {generate_text(n, 90)} version 2.0."
        for n, prefix in enumerate(prefixes)
    ]
    is_correct = [
        spans == plain.pattern_spans(text)
        for text, spans in zip(texts, tag_texts(spark, tagger, texts))
    ]
    assert np.mean(is_correct) >= 0.95


def test_tagger_detects_variants_missed_by_patterns(spark, tagger):
    variants = {
        "email": "kobali.7[at]mail2.example.com",
        "ip": "10[.]20[.]130[.]44",
        "phone": "(415) 555-0132",
    }
    texts = [f"bake lino {variant} nela kibo." for variant in variants.values()]
    assert not any(map(plain.pattern_spans, texts))
    assert tag_texts(spark, tagger, texts) == [
        [(kind, 10, 10 + len(variant))] for kind, variant in variants.items()
    ]


def test_no_spans_for_digit_free_rows_or_untrained_tagger(
    odd_documents, no_documents, tagger
):
    text_col = col("text")
    untrained = train_span_tagger(
        no_documents.withColumn("spans", find_pattern_spans(text_col))
    )
    tagged_df = odd_documents.select(
        text_col, tagger.with_patterns(text_col)["spans"], untrained.spans(text_col)
    )
    for text, spans, untrained_spans in tagged_df.collect():
        assert untrained_spans == [] and (spans == [] or any(map(str.isdigit, text)))


SPANS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(pii.PII_KINDS), st.integers(0, 30), st.integers(1, 12)),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(SPANS_STRATEGY, SPANS_STRATEGY)
def test_merge_spans_preserves_primary_and_trims_overlapping_secondary(
    primary, secondary
):
    primary, secondary = (
        [(kind, start, start + size) for kind, start, size in spans]
        for spans in (primary, secondary)
    )
    covered = {offset for _, start, end in primary for offset in range(start, end)}
    expected = list(primary)
    for kind, start, end in secondary:
        runs = [
            list(run)
            for is_covered, run in groupby(range(start, end), covered.__contains__)
            if not is_covered
        ]
        expected += [(kind, run[0], run[-1] + 1) for run in runs]
    assert merge_spans(primary, secondary) == sorted(
        expected, key=lambda span: (pii.PII_KINDS.index(span[0]), span)
    )


def test_detects_all_ip_addresses_in_large_log(spark, tagger):
    log_df = spark.range(1).select(
        repeat(lit("bako 10.20.130.44 "), 200_000).alias("text")
    )
    tagged_df = log_df.select(tagger.with_patterns(col("text")).alias("found")).select(
        "found.*"
    )
    assert tagged_df.select(F.size("matched"), F.size("spans") >= 200_000).first() == (
        200_000,
        True,
    )


def make_small_network(rng):
    shapes = {
        "symbols": (2, pii.SYMBOLS),
        "families": (2, 4),
        "recurrent": (2, 8, 5),
        "output": (2, 3, 2),
    }
    shapes |= {"output_bias": (3, 1), "transitions": (3, 3)}
    return {name: rng.normal(0, 0.7, shape) for name, shape in shapes.items()}


def compute_path_scores(weights, symbols):
    """Return the score of every possible tag sequence for one window."""
    emissions = pii._compute_emissions(weights, symbols)[:, :, 0]
    transitions = pii._build_transition_matrix(weights)
    paths = product(range(3), repeat=len(symbols))
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


def test_gradient_and_viterbi_match_brute_force():
    rng = np.random.default_rng(4)
    weights = make_small_network(rng)
    symbols = np.array([[97], [49], [64], [97]])
    tags = (0, 1, 2, 0)
    scores = compute_path_scores(weights, symbols)
    decoded = pii._viterbi(
        pii._compute_emissions(weights, symbols), pii._build_transition_matrix(weights)
    )
    assert tuple(decoded[:, 0]) == max(scores, key=scores.get)

    def compute_loss(perturbed_weights):
        scores = compute_path_scores(perturbed_weights, symbols)
        return np.logaddexp.reduce(list(scores.values())) - scores[tags]

    gradient = pii._tagger_gradient(weights, symbols, np.array(tags)[:, None])
    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape)
        finite_diff = (
            compute_loss(weights | {name: values + step})
            - compute_loss(weights | {name: values - step})
        ) / 2
        assert (gradient[name] * step).sum() == pytest.approx(finite_diff, rel=1e-5)


def test_emissions_match_reference_bidirectional_lstm():
    rng = np.random.default_rng(4)
    hidden_dim = 3
    embedding_dim = 2
    num_tags = 5
    shapes = {
        "symbols": (embedding_dim, pii.SYMBOLS),
        "families": (embedding_dim, 4),
        "output_bias": (num_tags, 1),
    }
    shapes |= {
        "recurrent": (2, 4 * hidden_dim, hidden_dim + embedding_dim + 1),
        "output": (2, num_tags, hidden_dim),
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def run_lstm(text, direction):
        hidden = np.zeros(hidden_dim)
        cell = np.zeros(hidden_dim)
        for char in text:
            char_class = (
                1
                if char.isalpha()
                else 2 if char.isdigit() else 3 if char.isspace() else 0
            )
            embedding = (
                weights["symbols"][:, pii._encode_character(char)]
                + weights["families"][:, char_class]
            )
            candidate, *gates = np.split(
                weights["recurrent"][direction] @ [*hidden, *embedding, 1], 4
            )
            input_gate, forget_gate, output_gate = (
                1 / (1 + np.exp(-2 * gate)) for gate in gates
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            yield weights["output"][direction] @ hidden

    texts = ["a@b.c 12", "ñ€\n 9-x("]
    emissions = pii._compute_emissions(
        weights,
        np.array([[pii._encode_character(char) for char in text] for text in texts]).T,
    )
    for i, text in enumerate(texts):
        expected = (
            np.add([*run_lstm(text, 0)], [*run_lstm(text[::-1], 1)][::-1])
            + weights["output_bias"].T
        )
        np.testing.assert_allclose(emissions[:, :, i], expected, atol=1e-12)


def test_candidate_filter_prunes_windows_without_missing_spans():
    rng = np.random.default_rng(5)
    transitions = pii._build_transition_matrix(
        {"transitions": rng.normal(0, 1, (5, 5))}
    )
    emissions = rng.normal(0, 1, (30, 5, 4000))
    emissions[:, pii.OUTSIDE_TAG] += rng.uniform(2, 10, 4000)
    span_windows = np.flatnonzero(
        pii._viterbi(emissions.copy(), transitions).any(axis=0)
    )
    candidate_windows = pii._find_candidate_windows(emissions, transitions)
    assert set(span_windows) <= set(candidate_windows)
    margins = emissions[:, pii.OUTSIDE_TAG] - emissions[:, 1:].max(axis=1)
    low_margin_windows = np.flatnonzero(
        margins.min(axis=0) <= 2 * (transitions.max() - transitions[0, 0])
    )
    assert 0 < len(span_windows) <= len(candidate_windows) < len(low_margin_windows)
