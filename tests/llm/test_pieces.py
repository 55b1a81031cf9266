"""Test that encoding matches SentencePiece token IDs and that decoding round-trips exactly."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from epiloom.llm import pieces
from epiloom.llm.pieces import (
    DEFAULT_MODEL,
    PieceTokenizer,
    encoded_documents,
    build_suffix_array,
)
from tests.llm.conftest import generate_text
from tests.support import make_df


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


@settings(deadline=None, database=None)
@given(st.text("ab\0é梦", min_size=1, max_size=200), st.integers(1, 70))
def test_suffix_array_is_sorted_to_given_depth(text, depth):
    suffixes = build_suffix_array(
        np.array([ord(char) for char in text], np.uint32), depth
    )
    assert [text[start : start + depth] for start in suffixes] == sorted(
        text[n : n + depth] for n in range(len(text))
    )
    assert sorted(suffixes) == list(range(len(text)))


def test_encoded_documents_match_sentencepiece_and_round_trip(
    spark, small_dir, tokenizer
):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    encoded = encoded_documents(spark, small_dir).toArrow().to_pylist()
    assert len(encoded) == len(texts) and all(row["round_trip"] for row in encoded)
    assert all(
        row["token_ids"] == tokenizer.model.encode(texts[row["doc_id"]])
        for row in encoded
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, tokenizer):
    ids = tokenizer.encode(col("text"))
    for text, encoded, decoded in odd_documents.select(
        "text", ids, tokenizer.decode(ids)
    ).collect():
        assert (encoded, decoded) == (tokenizer.model.encode(text or ""), text or "")
    assert no_documents.select(ids).collect() == []


def test_merges_match_sentencepiece_on_random_and_repeated_pieces(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(pieces, "BLOCK_CHARACTERS", 20_000)
    rng = random.Random(3)
    vocab = [piece.replace("▁", " ") for piece in tokenizer.spellings]
    texts = [
        "".join(rng.choices(vocab[: rng.choice([400, 3000, None])], k=40))
        for _ in range(600)
    ]
    texts += [
        unit * count + "x"
        for unit in (" ", "a", "-", "ab", ". ", "▁")
        for count in range(70)
    ]
    assert tokenizer._encode(pa.array(texts)).to_pylist() == tokenizer.model.encode(
        texts
    )


def test_unigram_encoding_finds_highest_scoring_segmentation():
    tokenizer = PieceTokenizer(model_type="unigram")
    text = "the international " + generate_text(7, 40)
    normalised = tokenizer.model.normalize(text)
    best = [0.0]
    for end in range(1, len(normalised) + 1):
        best.append(
            max(
                best[start] + tokenizer.score_of.get(normalised[start:end], -np.inf)
                for start in range(end)
            )
        )
    (ids,) = tokenizer._encode(pa.array([text])).to_pylist()
    assert (
        tokenizer.scores[ids].sum() == best[-1] and tokenizer.model.decode(ids) == text
    )


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer):
    word_ids = tokenizer.model.encode("word")
    invalid_byte_id = int(tokenizer.byte_ids[0xFF])
    cases = {
        "": None,
        "word": [1, *word_ids, 2],
        "word ⁇  ⁇ ": [*word_ids, None, 10**6],
        "�": [invalid_byte_id],
    }
    df = make_df(spark, "expected string, ids array<int>", list(cases.items()))
    for expected, text in df.select("expected", tokenizer.decode(col("ids"))).collect():
        assert text == expected


def test_passthrough_columns_allow_duplicates_and_output_name_collisions(
    spark, tokenizer
):
    documents = make_df(
        spark,
        "text string, n_tokens string, token_ids string",
        [("a b", "x", "y"), (None, "x", "y")],
    )
    encoded = tokenizer.encode_documents(documents, keep=["text", *documents.columns])
    ids = tokenizer.model.encode("a b")
    assert encoded.columns == ["text", "token_ids", "n_tokens", "round_trip"]
    assert list(map(tuple, encoded.collect())) == [
        ("a b", ids, len(ids), True),
        (None, [], 0, True),
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        PieceTokenizer()
