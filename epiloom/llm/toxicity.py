"""Toxicity classification using a sentence-level SVM with a Nyström-approximated subsequence string kernel.

Word similarity is based on shared three-letter subsequences, each weighted by a gap penalty (Lodhi et al. 2002),
which makes it robust to inserted or deleted letters. The sentence kernel is the sum, over all word pairs, of that
similarity raised to a power. Landmarks are single-word sentences.

A single inserted space or letter destroys most subsequences of a short word. To handle this, insults found during
training are deobfuscated before scoring if they are split by word breaks or have one letter inserted.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, xxhash64

from epiloom.llm.text import (
    classify_characters,
    to_code_points,
    map_texts,
    concat_ranges,
    run_start_mask,
)
from epiloom.llm.training import SampleLimits, sample_labelled_texts, sigmoid
from epiloom.primitives.arrays import split_into_lists
from epiloom.runtime import ensure_parallelism

# Characters map to 64 symbols: four non-letter classes, then a-z, then all other letters hashed by modulo.
IGNORED, WORD_BREAK, FULL_STOP, LINE_END, FIRST_LETTER = range(5)
ALPHABET_SIZE = 64
# Longer words and sentences are split into chunks.
MAX_WORD_LENGTH = 32
MAX_SENTENCE_LENGTH = 48
SENTENCES_PER_PASSAGE = 20
WORD_BATCH_SIZE = 128
WORD_CACHE_SIZE = 1_000_000
# Adjacent words that spell an insult are not merged if their expected co-occurrence count in clean texts reaches this.
CHANCE_COOCCURRENCE_THRESHOLD = 0.01


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted string kernel. A subsequence may skip ``max_gap`` letters in total, each scaling it by ``decay``.

    A higher ``power`` separates insults from similar clean words more sharply, but tolerates fewer inserted letters.
    """

    decay: float = 0.8
    max_gap: int = 3
    power: int = 3

    def blocks(
        self, words: pa.Array, landmarks: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word indices with their rows of kernel values against the landmarks."""
        # Build an inverted index from each subsequence to the landmarks that contain it.
        entries = [
            (rows[local_rows], codes, weights)
            for rows, local_rows, codes, weights in self._subsequences(landmarks)
        ]
        postings, codes, weights = map(np.concatenate, zip(*entries))
        sort_order = np.argsort(codes, kind="stable")
        postings = postings[sort_order]
        posting_weights = weights[sort_order]
        posting_counts = np.bincount(codes, minlength=ALPHABET_SIZE**3)
        posting_offsets = np.cumsum(posting_counts) - posting_counts

        for rows, local_rows, codes, weights in self._subsequences(words):
            counts = posting_counts[codes]
            matches = concat_ranges(posting_offsets[codes], counts)
            flat_indices = (
                np.repeat(local_rows * len(landmarks), counts) + postings[matches]
            )
            products = np.repeat(weights, counts) * posting_weights[matches]
            similarity = np.bincount(flat_indices, products, len(rows) * len(landmarks))
            yield rows, reduce(
                np.multiply,
                [similarity.reshape(len(rows), -1).astype(np.float32)] * self.power,
            )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Return the full kernel matrix between words and landmarks."""
        values = np.empty((len(words), len(landmarks)), np.float32)
        for rows, block in self.blocks(words, landmarks):
            values[rows] = block
        return values

    def _subsequences(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield word indices and sparse unit vectors as (row, code, weight) for each batch of equal-length words."""
        lengths = pc.binary_length(words).to_numpy()
        for length in np.unique(lengths):
            word_indices = np.flatnonzero(lengths == length)
            word_bytes = b"".join(
                words.take(word_indices).to_numpy(zero_copy_only=False)
            )
            letters = (
                np.frombuffer(word_bytes, np.uint8).reshape(-1, length).astype(np.int32)
            )
            letters = np.pad(letters, ((0, 0), (1, 1)), constant_values=WORD_BREAK)
            triples = [
                (i, j, k)
                for i, j, k in combinations(range(length + 2), 3)
                if k - i - 2 <= self.max_gap
            ]
            first, second, third = np.array(triples, np.int32).T
            gap_weights = self.decay ** np.arange(ALPHABET_SIZE)
            for start in range(0, len(word_indices), WORD_BATCH_SIZE):
                batch = letters[start : start + WORD_BATCH_SIZE]
                packed = (
                    batch[:, first] << 18
                    | batch[:, second] << 12
                    | batch[:, third] << 6
                    | (third - first - 2)
                )
                packed = np.sort(packed, axis=1).ravel()
                local_rows = np.repeat(np.arange(len(batch)), len(triples))
                run_starts = np.flatnonzero(run_start_mask(local_rows, packed >> 6))
                local_rows = local_rows[run_starts]
                weights = np.add.reduceat(gap_weights[packed & 63], run_starts)
                weights /= np.sqrt(np.bincount(local_rows, weights * weights))[
                    local_rows
                ]
                yield word_indices[start : start + WORD_BATCH_SIZE], local_rows, packed[
                    run_starts
                ] >> 6, weights


@dataclass(frozen=True)
class Lexicon:
    """Distinct ``insults`` (words that are toxic on their own) and the clean-text vocabulary with its counts."""

    insults: pa.Array
    clean_words: pa.Array
    clean_counts: pa.Array

    def restore(
        self, words: pa.Array, is_sentence_start: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Deobfuscate insults, returning the words in order and a mask of the input words that were kept.

        Legitimate words are unchanged: ``thrash`` does not become ``trash`` if it occurs in clean texts, and
        ``worth less`` does not become ``worthless`` if both words are common there.
        """
        # Insults are encoded first, so an insult's lexicon index is also its word ID.
        encoded = pa.concat_arrays([self.insults, words]).dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()[len(self.insults) :]
        counts = (
            self.clean_counts.take(pc.index_in(vocabulary, self.clean_words))
            .fill_null(0)
            .to_numpy()
        )
        frequencies = counts / pc.sum(self.clean_counts).as_py()
        lengths = pc.binary_length(vocabulary).to_numpy()

        # Try deleting each interior letter of unknown words. An extra first or last letter usually forms another word.
        corrected_ids = np.arange(len(vocabulary), dtype=np.int32)
        is_candidate = (
            (counts == 0)
            & (corrected_ids >= len(self.insults))
            & np.isin(lengths - 1, lengths[: len(self.insults)])
        )
        for pos in range(1, lengths[is_candidate].max(initial=0) - 1):
            candidates = np.flatnonzero(is_candidate & (lengths > pos + 1))
            shortened = pc.binary_replace_slice(
                vocabulary.take(candidates), pos, pos + 1, b""
            )
            matches = pc.index_in(shortened, self.insults)
            corrected_ids[candidates[np.flatnonzero(matches.is_valid())]] = (
                matches.drop_null()
            )
        restored_ids = corrected_ids[word_ids]

        # Merge each word with the following words in its sentence while the result is a prefix of an insult.
        prefixes = {
            insult[:end]
            for insult in self.insults.to_pylist()
            for end in range(1, len(insult))
        }
        prefixes = pa.array(prefixes, pa.binary())
        starts = np.flatnonzero(np.asarray(pc.is_in(vocabulary, prefixes))[word_ids])
        merged = words.take(starts)
        expected_counts = counts[word_ids[starts]]
        has_next = np.append(~is_sentence_start[1:], False)
        merge_counts = np.zeros(len(words), int)
        step = 0
        while len(starts):
            can_extend = (
                np.asarray(pc.is_in(merged, prefixes)) & has_next[starts + step]
            )
            starts, step = starts[can_extend], step + 1
            merged = pc.binary_join_element_wise(
                merged.filter(can_extend), words.take(starts + step), b""
            )
            expected_counts = (
                expected_counts[can_extend] * frequencies[word_ids[starts + step]]
            )
            matches = pc.index_in(merged, self.insults).fill_null(-1).to_numpy()
            is_match = (matches >= 0) & (
                expected_counts < CHANCE_COOCCURRENCE_THRESHOLD
            )
            restored_ids[starts[is_match]], merge_counts[starts[is_match]] = (
                matches[is_match],
                step,
            )

        keep_mask = np.ones(len(words), bool)
        merge_starts = np.flatnonzero(merge_counts)
        keep_mask[concat_ranges(merge_starts + 1, merge_counts[merge_starts])] = False
        keep_mask[merge_starts] = True
        return (
            pa.DictionaryArray.from_arrays(restored_ids[keep_mask], vocabulary),
            keep_mask,
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Kernel SVM. A sentence's margin is ``bias`` plus its ``landmarks`` kernel values dotted with ``coefficients``.

    ``pooling`` holds the logistic regression weights that aggregate a text's margins into its score.
    """

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float
    pooling: np.ndarray
    lexicon: Lexicon | None = None
    # Per-task cache of each word's margin contribution, to avoid recomputing its kernel values.
    _effects: list[pa.RecordBatch] = field(default_factory=list, init=False, repr=False)

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score`` (the probability that the text is toxic) and per-sentence ``margins``.

        A positive margin indicates a toxic sentence. A text that is null or has no letters has no sentences, and is
        scored like a text with no toxic sentences.
        """
        return map_texts(
            text,
            self._assess,
            "score double, margins array<float>",
            slice_bytes=1 << 22,
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        sentences = _tokenize_sentences(texts, self.lexicon)
        margins = self._margins(sentences.flatten())
        counts = sentences.value_lengths().to_numpy()
        scores = sigmoid(compute_pooling_features(margins, counts) @ self.pooling)
        margin_lists = split_into_lists(pa.array(margins.astype(np.float32)), counts)
        return pa.StructArray.from_arrays([scores, margin_lists], ["score", "margins"])

    def _margins(self, sentences: pa.Array) -> np.ndarray:
        words = sentences.flatten().dictionary_encode()
        cache = pa.Table.from_batches(
            self._effects, pa.schema({"word": pa.binary(), "effect": pa.float64()})
        )
        cache_rows = pc.index_in(words.dictionary, cache["word"])
        effects = np.nan_to_num(cache["effect"].take(cache_rows).to_numpy())
        misses = np.flatnonzero(cache_rows.is_null())
        if len(self.landmarks):
            for rows, block in self.kernel.blocks(
                words.dictionary.take(misses), self.landmarks
            ):
                effects[misses[rows]] = block @ self.coefficients
        if cache.num_rows < WORD_CACHE_SIZE:
            self._effects.append(
                pa.record_batch(
                    {"word": words.dictionary.take(misses), "effect": effects[misses]}
                )
            )
        sentence_ids = pc.list_parent_indices(sentences).to_numpy()
        return self.bias + np.bincount(
            sentence_ids, effects[words.indices.to_numpy()], len(sentences)
        )


def symbol_of(character: str) -> int:
    if character.isalpha():
        letter = unicodedata.normalize("NFKC", character).lower()[0]
        return FIRST_LETTER + (
            ord(letter) - ord("a") if "a" <= letter <= "z" else 26 + ord(letter) % 34
        )
    if character == "\n":
        return LINE_END
    if character.isspace() or character in ",;:/":
        return WORD_BREAK
    return FULL_STOP if character in ".!?" else IGNORED


def _tokenize_sentences(texts: pa.Array, lexicon: Lexicon | None = None) -> pa.Array:
    """Tokenize each text into a list of sentences, each a list of distinct symbol-encoded words.

    Digits and punctuation inside a word are dropped and runs of single letters are merged, which normalises
    ``w.o.r.d`` and ``w o r d``. A sentence ends at a newline, or at a full stop between two words. With a ``lexicon``,
    insults obfuscated as ``wo rd`` or ``woxrd`` are also restored.
    """
    code_points, lengths = to_code_points(texts)
    symbols = classify_characters(code_points, symbol_of)
    text_ends = np.cumsum(lengths)
    symbols = np.insert(symbols, text_ends, LINE_END)
    text_ends = text_ends + np.arange(len(texts))

    # Find runs of letters. The separators before a run determine whether it starts a word or a sentence.
    is_letter = symbols >= FIRST_LETTER
    edges = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]
    gaps = starts - np.append(0, edges[1::2])[:-1]
    sep_flags = np.bitwise_or.reduceat(
        1 << symbols[~is_letter][: gaps.sum() + 1], np.append(0, np.cumsum(gaps))
    )[:-1]
    text_ids = np.searchsorted(text_ends, starts)
    group_starts = np.flatnonzero(
        run_start_mask(text_ids) | (sep_flags & (1 << WORD_BREAK | 1 << LINE_END) > 0)
    )
    text_ids = text_ids[group_starts]
    sep_flags = sep_flags[group_starts]
    sizes = np.add.reduceat(sizes, group_starts)

    group_starts = np.flatnonzero(run_start_mask(text_ids, sizes) | (sizes > 1))
    text_ids = text_ids[group_starts]
    sep_flags = sep_flags[group_starts]
    sizes = np.add.reduceat(sizes, group_starts)
    is_sentence_start = run_start_mask(text_ids) | (
        sep_flags & (1 << FULL_STOP | 1 << LINE_END) > 0
    )

    n_chunks = -(-sizes // MAX_WORD_LENGTH)
    chunk_indices = concat_ranges(0, n_chunks)
    offsets = np.append(
        np.repeat(np.cumsum(sizes) - sizes, n_chunks) + chunk_indices * MAX_WORD_LENGTH,
        sizes.sum(),
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(symbols[is_letter]),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(chunk_indices), buffers)

    text_ids = np.repeat(text_ids, n_chunks)
    is_sentence_start = np.repeat(is_sentence_start, n_chunks) & (chunk_indices == 0)
    if lexicon is not None:
        words, keep_mask = lexicon.restore(words, is_sentence_start)
        text_ids = text_ids[keep_mask]
        is_sentence_start = is_sentence_start[keep_mask]

    word_counts = np.diff(np.flatnonzero(is_sentence_start), append=len(words))
    group_starts = np.flatnonzero(
        concat_ranges(0, word_counts) % MAX_SENTENCE_LENGTH == 0
    )
    sentence_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(words))
    )
    encoded = words.dictionary_encode()
    pair_keys = np.sort(sentence_ids << 32 | encoded.indices.to_numpy())
    pair_sentence_ids, pair_word_ids = np.divmod(
        pair_keys[run_start_mask(pair_keys)], 1 << 32
    )
    sentences = split_into_lists(
        encoded.dictionary.take(pair_word_ids), np.bincount(pair_sentence_ids)
    )
    return split_into_lists(
        sentences, np.bincount(text_ids[group_starts], minlength=len(texts))
    )


def compute_pooling_features(
    margins: np.ndarray, sentence_counts: np.ndarray
) -> np.ndarray:
    """Return each text's maximum passage toxicity, mean sentence toxicity and an intercept term.

    The maximum detects a single toxic passage in a long text without accumulating weak matches from its other words.
    """
    text_ids = np.repeat(np.arange(len(sentence_counts)), sentence_counts)
    indices = np.arange(len(margins))
    cumsums = np.append(0, np.cumsum(np.maximum(margins + 0.5, 0)))
    ends = np.cumsum(sentence_counts)
    maxima = np.zeros(len(sentence_counts))
    np.maximum.at(
        maxima,
        text_ids,
        cumsums[np.minimum(indices + SENTENCES_PER_PASSAGE, ends[text_ids])]
        - cumsums[indices],
    )
    density = np.minimum(
        (cumsums[ends] - cumsums[ends - sentence_counts]) / (sentence_counts + 10), 0.25
    )
    return np.column_stack(
        [np.log1p(maxima), 4 * np.sqrt(density), np.ones(len(maxima))]
    )


def train_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(20_000, 8_000_000),
    max_sentences: int = 60_000,
    landmark_count: int = 256,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 4.0,
) -> ToxicityClassifier:
    """Train a classifier on ``labels.toxic``, where each text has one or more sentences.

    Uses multiple-instance learning (Andrews et al. 2002). Sentences initially inherit their text's label. In a toxic
    text, only the highest-margin sentence and those with a positive margin stay positive when the SVM is refitted.
    ``limits`` caps the labelled texts collected, and the SVM is fitted on as many as fit within ``max_sentences``.
    If either class has no words, the classifier predicts the toxic class prior for every text.
    """
    sample = (
        sample_labelled_texts(documents, labels, "toxic", limits)
        .withColumn(
            "text", map_texts(col("text"), _tokenize_sentences, "array<array<binary>>")
        )
        .withColumn("draw", xxhash64("digest", "label"))
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() == 1
    sample_weights = sample["weight"].to_numpy()
    counts = texts.value_lengths().to_numpy()
    is_eligible = (counts > 0) & (counts <= max_sentences)
    train_rows = np.flatnonzero(
        is_eligible & (np.cumsum(counts * is_eligible) <= max_sentences)
    )
    prior = np.array(
        [
            0,
            0,
            np.log(
                (sample_weights[is_toxic].sum() + 1)
                / (sample_weights[~is_toxic].sum() + 2)
            ),
        ]
    )
    if len(set(is_toxic[train_rows])) < 2:
        return ToxicityClassifier(
            kernel, pa.array([], pa.binary()), np.empty(0), -1.0, prior
        )

    landmarks = select_landmarks(texts, is_toxic, landmark_count, kernel)
    eigvals, eigvecs = np.linalg.eigh(kernel.matrix(landmarks, landmarks).astype(float))
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )
    features = _nystrom_features(
        texts.take(train_rows).flatten(), landmarks, whitening, kernel
    )

    in_toxic_text = np.repeat(is_toxic[train_rows], counts[train_rows])
    is_positive = in_toxic_text
    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(3):
        weights = fit_svm(
            features,
            np.where(in_toxic_text, 1, -1),
            is_positive | ~in_toxic_text,
            cost,
            weights,
        )
        margins = features @ weights
        max_margins = np.maximum.reduceat(
            margins, np.cumsum(counts[train_rows]) - counts[train_rows]
        )
        is_positive = in_toxic_text & (
            (margins > 0) | (margins == np.repeat(max_margins, counts[train_rows]))
        )

    coefficients = (whitening @ weights[:-1]).astype(float)
    model = ToxicityClassifier(
        kernel, landmarks, coefficients, float(weights[-1]), prior
    )
    pooling_features = compute_pooling_features(model._margins(texts.flatten()), counts)
    pooling = fit_pooling(
        pooling_features, is_toxic, sample_weights / sample_weights.mean()
    )

    candidates = texts.filter(is_toxic).flatten().flatten().unique()
    is_insult = (
        model._margins(split_into_lists(candidates, np.ones(len(candidates), int))) > 0
    )
    clean_words, clean_counts = (
        texts.filter(~is_toxic).flatten().flatten().value_counts().flatten()
    )
    return replace(
        model,
        pooling=pooling,
        lexicon=Lexicon(candidates.filter(is_insult), clean_words, clean_counts),
    )


def select_landmarks(
    texts: pa.Array, is_toxic: np.ndarray, count: int, kernel: SubsequenceKernel
) -> pa.Array:
    """Select landmarks: 75% words indicative of toxic texts and 25% hard negatives (the most similar clean words).

    Each greedy selection downweights the texts containing that word, so that the landmarks cover all toxic texts.
    """
    words = texts.flatten().flatten().dictionary_encode()
    vocabulary = words.dictionary
    vocab_size = len(words.dictionary)
    word_text_ids = pc.list_parent_indices(texts).to_numpy()[
        pc.list_parent_indices(texts.flatten()).to_numpy()
    ]
    pair_keys = np.sort(word_text_ids * vocab_size + words.indices.to_numpy())
    text_ids, word_ids = np.divmod(pair_keys[run_start_mask(pair_keys)], vocab_size)
    toxic_rate = (
        np.bincount(word_ids[is_toxic[text_ids]], minlength=vocab_size) / is_toxic.sum()
    )
    clean_rate = (
        np.bincount(word_ids[~is_toxic[text_ids]], minlength=vocab_size)
        / (~is_toxic).sum()
    )
    relevance = (
        np.maximum(
            0, (toxic_rate - clean_rate) / (toxic_rate + clean_rate + 1 / len(texts))
        )
        ** 3
    )

    is_relevant = is_toxic[text_ids] & (relevance[word_ids] > 0)
    text_ids = text_ids[is_relevant]
    word_ids = word_ids[is_relevant]
    text_weights = np.ones(len(texts))
    is_selected = np.zeros(vocab_size, bool)
    for _ in range(min(vocab_size, count - count // 4)):
        best_id = np.argmax(
            np.where(
                is_selected,
                -1,
                relevance * np.bincount(word_ids, text_weights[text_ids], vocab_size),
            )
        )
        is_selected[best_id] = True
        text_weights[text_ids[word_ids == best_id]] *= 0.7

    confusability = np.zeros(vocab_size)
    for rows, block in kernel.blocks(vocabulary, vocabulary.filter(is_selected)):
        confusability[rows] = np.sqrt(clean_rate[rows]) * (
            np.square(np.square(block)) @ toxic_rate[is_selected]
        )
    is_selected[
        np.argsort(np.where(is_selected, 1, -confusability), kind="stable")[
            : count // 4
        ]
    ] = True
    return vocabulary.filter(is_selected)


def _nystrom_features(
    sentences: pa.Array,
    landmarks: pa.Array,
    whitening: np.ndarray,
    kernel: SubsequenceKernel,
) -> np.ndarray:
    """Return per-sentence feature rows whose dot products approximate the kernel, plus a final intercept column."""
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), 4096):
        batch = sentences[start : start + 4096]
        words = batch.flatten().dictionary_encode()
        sizes = batch.value_lengths().to_numpy()
        word_kernel = kernel.matrix(words.dictionary, landmarks)
        word_ids = words.indices.to_numpy()
        sums = np.zeros((len(batch), len(landmarks)), np.float32)
        offsets = np.cumsum(sizes) - sizes
        for pos in range(sizes.max()):
            sums[sizes > pos] += word_kernel[word_ids[offsets[sizes > pos] + pos]]
        features[start : start + len(batch), :-1] = sums @ whitening
    return features


def fit_svm(
    features: np.ndarray,
    targets: np.ndarray,
    is_labelled: np.ndarray,
    cost: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise half the squared norm plus ``cost`` times the squared hinge loss by Newton's method (Chapelle 2007)."""
    penalty = np.append(np.ones(len(weights) - 1), 1e-6)
    for _ in range(30):
        slack = 1 - targets * (features @ weights)
        support = np.flatnonzero(is_labelled & (slack > 0))
        hessian = np.diag(penalty)
        gradient = penalty * weights
        for rows in np.array_split(support, len(support) // 8192 + 1):
            batch = features[rows]
            hessian += 2 * cost * (batch.T @ batch)
            gradient -= 2 * cost * ((targets * slack)[rows].astype(np.float32) @ batch)
        direction = -np.linalg.solve(hessian, gradient).astype(np.float32)
        margin_delta, step_sizes = (targets * (features @ direction))[
            is_labelled
        ], np.append(0, 0.5 ** np.arange(8))
        objectives = [
            penalty @ (weights + step_size * direction) ** 2 / 2
            + cost
            * np.square(
                np.maximum(slack[is_labelled] - step_size * margin_delta, 0)
            ).sum()
            for step_size in step_sizes
        ]
        weights = weights + float(step_sizes[np.argmin(objectives)]) * direction
        if min(objectives) > 0.9999 * objectives[0]:
            break
    return weights


def fit_pooling(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression of the text labels on the pooling features, using damped Newton steps.

    Mean sentence toxicity has a stronger ridge penalty, so the most toxic passage dominates where the labels allow.
    """
    weights = np.zeros(features.shape[1])
    ridge = np.diag([0.15, 1.0, 0.01])
    for _ in range(60):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - is_toxic)) + ridge @ weights
        )
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
            + ridge
        )
        weights -= 0.5 * np.linalg.solve(hessian, gradient)
    return weights


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic sentence count. Labels for 20% of IDs are held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    classifier = train_toxicity_classifier(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    prediction = classifier.assess(col("text"))
    return ensure_parallelism(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["score"].alias("score"),
        (prediction["score"] >= 0.5).cast("int").alias("predicted"),
        size(F.filter(prediction["margins"], lambda margin: margin > 0)).alias(
            "n_toxic_sentences"
        ),
    )
