"""Tests for the Elias-Fano trie and n-gram model against sorted-list and dictionary references."""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.llm import language_model
from epiloom.llm.language_model import (
    LanguageModel,
    WordKeys,
    language_model_scores,
    train_language_model,
)
from epiloom.llm.ngram_rows import (
    HASHED_KEY_OFFSET,
    pack_rows,
    rank_keys,
    search_rows,
    argsort_rows,
    unpack_column,
    unpack_keys,
)
from epiloom.llm.trie import LOG_STEP, EliasFano, TrieLevel, Trie, write_trie
from tests.llm import plain
from tests.llm.conftest import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_same_rows, make_df


@settings(deadline=None, database=None)
@given(st.integers(1, 700), st.sampled_from([3, 11, 30, 62]), st.integers(0, 99))
def test_elias_fano_supports_random_access_and_search(size, bits, seed):
    rng = np.random.default_rng(seed)
    values = np.sort(rng.integers(0, 1 << bits, size) >> rng.integers(0, bits, size))
    indices = rng.integers(size, size=20)
    assert (
        EliasFano(EliasFano.encode(values)).at(indices).tolist()
        == values[indices].tolist()
    )

    distinct = np.unique(values)
    targets = np.concatenate([values[indices], values[indices] + 1, [0]])
    index_by_value = {value: i for i, value in enumerate(distinct)}
    assert EliasFano(EliasFano.encode(distinct)).find(targets).tolist() == [
        index_by_value.get(target, -1) for target in targets
    ]


def test_elias_fano_uses_about_log_gap_plus_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(1, 512, 100_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 8 + 3


def test_packed_rows_round_trip():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 2**63, (30_000, 3)) >> rng.integers(0, 64, (30_000, 3))
    sizes = np.array([10, 1, 29_989])
    rows = np.concatenate(
        [sorted(group.tolist()) for group in np.split(rows, np.cumsum(sizes)[:-1])]
    )
    packed = pa.table(pack_rows(rows.T[:2], rows.T[2:], sizes))
    for packed_slice, start in ((packed, 0), (packed[1:], 10), (packed[:0], len(rows))):
        assert np.array_equal(
            [*unpack_keys(packed_slice, 2), unpack_column(packed_slice, 2)],
            rows[start:].T,
        )


def test_row_sort_and_search_are_lexicographic_for_short_and_hashed_keys():
    rng = np.random.default_rng(5)
    words = np.concatenate(
        [
            np.arange(9),
            rng.integers(HASHED_KEY_OFFSET, 2 * HASHED_KEY_OFFSET - 1, 40_000),
        ]
    )
    rows, queries = np.split(
        words[rng.integers(len(words), size=(30_300, 4)) >> [14, 8, 0, 0]], [30_000]
    )
    keys, ranks = rank_keys(rows.T)
    ranks, expected = [column[argsort_rows(ranks)] for column in ranks], sorted(
        rows.tolist()
    )
    assert keys[np.column_stack(ranks)].tolist() == expected
    queries = np.concatenate([queries, rows[:300]])
    for side, bisect in (("left", bisect_left), ("right", bisect_right)):
        assert search_rows(keys, ranks, queries, side).tolist() == [
            bisect(expected, row) for row in queries.tolist()
        ]


def test_duplicate_windows_across_batches_are_merged_incrementally(monkeypatch):
    batch = pa.record_batch(
        {"range": [7]}
        | pack_rows(np.array([[3, 3], [4, 5]]), [np.array([1, 2])], np.array([2]))
    )
    monkeypatch.setattr(language_model, "WINDOWS_AT_ONCE", 3)
    range_id, keys, windows, counts = language_model._merge_windows([batch] * 50, 2)
    assert (range_id, keys[np.stack(windows)].tolist(), counts.tolist()) == (
        7,
        [[3, 3], [4, 5]],
        [50, 100],
    )


def test_memory_mapped_trie_finds_exactly_the_stored_ngrams(tmp_path):
    rng = np.random.default_rng(1)
    trigrams, prefixes, levels = rng.integers(1, 15, (900, 3)), [[]], []
    for length in (1, 2, 3):
        ngrams = np.unique(trigrams[:, :length], axis=0)
        parents, prefixes = (
            np.array([prefixes.index(ngram[:-1]) for ngram in ngrams.tolist()]),
            ngrams.tolist(),
        )
        levels.append(
            TrieLevel(
                parents, ngrams[:, -1], rng.normal(size=len(ngrams)), np.zeros(14, int)
            )
        )
    write_trie(f"{tmp_path}/trie", np.arange(15), levels)
    trie = Trie(f"{tmp_path}/trie")
    queries = rng.integers(0, 17, (3000, 3))
    *_, (rows, nodes) = trie.walk([trie.word_numbers(column) for column in queries.T])
    stored = dict(zip(map(tuple, ngrams), levels[-1].logarithms))
    assert rows.tolist() == [
        row for row, ngram in enumerate(queries) if tuple(ngram) in stored
    ]
    np.testing.assert_allclose(
        trie.logarithms(2, nodes),
        [stored[tuple(ngram)] for ngram in queries[rows]],
        atol=LOG_STEP,
    )
    assert not any(values.flags.owndata for values in trie.arrays.values())


def assert_scores_match(scored, rows, reference_model):
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored
    )
    expected = sorted(
        (str(doc_id), *reference_model.score(text)) for doc_id, text, *_ in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (_, n_tokens, _, base_score, score), (
        *_,
        expected_base_score,
        expected_score,
    ) in zip(actual, expected):
        assert base_score == pytest.approx(expected_base_score, rel=1e-9)
        assert score == pytest.approx(expected_score, abs=(n_tokens + 1) * LOG_STEP)


@pytest.mark.parametrize(
    ("order", "discount", "range_bytes"),
    [(3, 1.0, 1500), (4, 0.6, 4000), (1, 1.0, 10**7)],
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, odd_documents, odd_rows, tmp_path, order, discount, range_bytes
):
    # One bigram is the prefix of a third of all trigrams, so its children span several shards.
    skewed_rows = [
        (100 + seed, generate_text(seed % 12).replace(" ", " of the "), "en", "web")
        for seed in range(30)
    ]
    unseen_rows = [(900, "of the never seen of the " + generate_text(99), "en", "web")]
    train_df = odd_documents.unionByName(
        make_df(spark, DOCUMENT_SCHEMA, skewed_rows), allowMissingColumns=True
    )
    train_language_model(
        train_df.coalesce(3), f"{tmp_path}/model", order, discount, range_bytes
    )
    model = LanguageModel.load(spark, f"{tmp_path}/model")
    assert len(model.paths) > 3 or order == 1

    scored = model.score(
        train_df.unionByName(
            make_df(spark, DOCUMENT_SCHEMA, unseen_rows), allowMissingColumns=True
        )
    )
    reference_model = plain.NgramModel(
        [row[1] for row in odd_rows + skewed_rows], order, discount
    )
    assert_scores_match(
        scored.collect(), odd_rows + skewed_rows + unseen_rows, reference_model
    )


def test_singleton_ngrams_are_stored_and_reward_matching_word_order(spark, tmp_path):
    seen = (1, "one two three four five", "en", "web")
    shuffled = (2, "four two five one three", "en", "web")
    model = train_language_model(
        make_df(spark, DOCUMENT_SCHEMA, [seen]), f"{tmp_path}/model"
    )
    scores = {
        row.doc_id: row
        for row in model.score(
            make_df(spark, DOCUMENT_SCHEMA, [seen, shuffled])
        ).collect()
    }
    assert scores[1].base_score == pytest.approx(scores[2].base_score)
    assert (
        scores[1].score > scores[1].base_score + 1
        and scores[2].score < scores[2].base_score
    )

    # Including the BOS and EOS markers, the text has seven tokens, six bigrams and five trigrams.
    keys, windows, _ = model.word_keys.sorted_windows(
        pa.array([seen[1]]), 3, backwards=True
    )
    (trie,) = map(Trie, model.paths)
    assert [
        len(nodes) for _, nodes in trie.walk(trie.word_numbers(keys)[np.stack(windows)])
    ] == [7, 6, 5]


@settings(deadline=None, database=None)
@given(
    st.text("aBñ  \n", max_size=24), st.integers(1, 4), st.booleans(), st.integers(1, 6)
)
def test_window_blocks_emit_each_window_exactly_once(
    text, order, backwards, block_bytes
):
    def collect_windows(blocks):
        return sorted(
            row
            for keys, windows, _ in blocks
            for row in keys[np.column_stack(windows)].tolist()
        )

    word_keys = WordKeys(np.zeros(1, int), np.zeros(1, int))
    texts = pa.array([text])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "SLICE_BYTES", block_bytes)
        actual = collect_windows(word_keys.window_blocks(texts, order, backwards))
    assert actual == collect_windows(
        [word_keys.sorted_windows(texts, order, backwards)]
    )


def test_blockwise_training_and_scoring_preserve_scores(spark, tmp_path, monkeypatch):
    documents = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (1, generate_text(1, 300)),
            (2, "bako"),
            (3, generate_text(3, 90)),
            (3, generate_text(3, 90)),
        ],
    )
    expected = train_language_model(documents, f"{tmp_path}/whole").score(documents)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 100)
    actual = train_language_model(documents, f"{tmp_path}/blocks").score(documents)
    assert_same_rows(actual, expected, tolerance=1e-6)


def test_model_trained_on_empty_input_has_no_known_tokens(
    no_documents, odd_documents, tmp_path
):
    model = train_language_model(no_documents, f"{tmp_path}/model")
    assert {
        (row.n_known, row.score) for row in model.score(odd_documents).collect()
    } == {(0, 0.0)}
    assert model.score(no_documents).count() == 0


def test_job_excludes_held_out_documents_from_training(spark, tiny_dir):
    texts = dict(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    scored = language_model_scores(spark, tiny_dir).collect()
    assert all(row.held_out == (plain.hash_fold(row.doc_id, 10) == 0) for row in scored)
    reference_model = plain.NgramModel(
        [texts[row.doc_id] for row in scored if not row.held_out]
    )
    assert {row.train_tokens for row in scored} == {reference_model.totals[()]}
    assert_scores_match(scored, texts.items(), reference_model)
