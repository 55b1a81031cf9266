"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

import codecs
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from epiloom.llm.text import (
    classify_characters,
    to_code_points,
    is_oversized_text,
    map_texts,
    run_start_mask,
    iter_batch_slices,
)
from epiloom.llm.training import SampleLimits, sample_labelled_texts
from epiloom.primitives.arrays import split_into_lists
from epiloom.runtime import ensure_parallelism

UNDETERMINED_LANGUAGE = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
# Limits a slice to 2,048 texts, so a text index and a feature index can be packed into 32 bits.
SLICE_BYTES = 1 << 19
CALIBRATION_INTERVAL = 5

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for follow-the-regularised-leader (FTRL; McMahan et al. 2013) with elastic-net penalties."""

    rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.005
    l2: float = 0.005
    epochs: int = 2


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. ``weights`` has one row per ``active`` feature and one column per language."""

    languages: list[str]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, text: Column) -> Column:
        """Return a struct with the most likely ``lang`` for the whole text and its calibrated probability ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties go to the language that sorts first, and identical texts get identical results. Long texts are processed
        in blocks, so memory use stays within a small multiple of the text size.
        """
        return map_texts(text, self._identify, "lang string, score double", SLICE_BYTES)

    def _identify(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.languages:
            text_ids, features, values = _tf_idf(texts, self.idf)
            feature_to_row = np.full(NUM_FEATURES, -1, np.int32)
            feature_to_row[self.active] = np.arange(len(self.active))
            active_idx = np.flatnonzero(feature_to_row[features] >= 0)
            text_ids, rows, values = (
                text_ids[active_idx],
                feature_to_row[features[active_idx]],
                values[active_idx],
            )
            logits = [
                np.bincount(text_ids, values * column[rows], len(texts))
                for column in self.weights.T
            ]
            probabilities = _softmax(np.column_stack(logits) / self.temperature)
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            predictions[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)[has_letter]
            ]
            scores[has_letter] = probabilities.max(axis=1)[has_letter]
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang", "score"]
        )


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or that of a space for any other character."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _count_ngrams(
    texts: pa.Array, block_bytes: int = SLICE_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, hashed feature, count) arrays for the n-grams of each text, space-padded at both ends."""
    if is_oversized_text(texts, block_bytes):
        counts = _count_ngrams_in_blocks(texts[0].as_buffer(), block_bytes)
        features = np.flatnonzero(counts)
        return np.zeros_like(features), features, counts[features]

    code_points, lengths = to_code_points(texts)
    ends = np.cumsum(lengths)
    boundaries = np.concatenate([ends - lengths, ends])
    chars = np.insert(
        classify_characters(code_points, _normalize_character, np.uint32),
        boundaries,
        ord(" "),
    )
    shifted_text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths + 2
    )

    keys = []
    for offset, features in enumerate(_hash_ngrams(chars)):
        within_text = shifted_text_ids[: len(features)] == shifted_text_ids[offset:]
        keys.append((shifted_text_ids[offset:] | features)[within_text])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts].astype(np.int64)
    return (
        distinct_keys >> FEATURE_BITS,
        distinct_keys & (NUM_FEATURES - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _count_ngrams_in_blocks(text: pa.Buffer, block_bytes: int) -> np.ndarray:
    """Count every feature in one text, block by block. Each n-gram is counted in the block where it ends."""
    byte_blocks = (
        text[start : start + block_bytes].to_pybytes()
        for start in range(0, text.size, block_bytes)
    )
    counts = np.zeros(NUM_FEATURES, np.int64)
    overlap = np.empty(0, np.uint32)
    for block in chain(" ", codecs.iterdecode(byte_blocks, "utf-8"), " "):
        chars = np.append(
            overlap,
            classify_characters(
                to_code_points(pa.array([block]))[0], _normalize_character, np.uint32
            ),
        )
        for offset, features in enumerate(_hash_ngrams(chars)):
            np.add.at(counts, features[max(len(overlap) - offset, 0) :], 1)
        overlap = chars[1 - MAX_NGRAM_LENGTH :]
    return counts


def _hash_ngrams(chars: np.ndarray) -> Iterator[np.ndarray]:
    """For each n from 1 to ``MAX_NGRAM_LENGTH``, yield the hashed feature of the n-gram at every start position."""
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ chars[offset:]) * np.uint32(
            0x9E3779B1
        )
        yield hashes >> (32 - FEATURE_BITS)


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute sublinear TF-IDF, L2-normalized per text, in the same sparse format as ``_count_ngrams``."""
    text_ids, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    return (
        text_ids,
        features,
        values / np.sqrt(np.bincount(text_ids, values * values))[text_ids],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every hashed n-gram across all documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], SLICE_BYTES):
                partition_freqs += np.bincount(
                    _count_ngrams(batch["text"][rows])[1], minlength=NUM_FEATURES
                )
        seen_features = np.flatnonzero(partition_freqs)
        yield pa.record_batch(
            [seen_features, partition_freqs[seen_features]], ["feature", "texts"]
        )

    feature_counts = (
        documents.select(make_valid_utf8(coalesce("text", lit(""))).alias("text"))
        .mapInArrow(count_doc_freqs, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts["texts"].to_numpy()
    # Every text is padded with spaces, so the maximum document frequency equals the number of documents.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def train_language_identifier(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: FtrlConfig = FtrlConfig(),
) -> LanguageIdentifier:
    """Train a language classifier on the documents' ``text`` and non-null ``lang`` labels.

    IDF is computed over all documents. The weights are fitted on a language-balanced sample capped by ``limits``.
    Every fifth text of each language is held out to calibrate the temperature.
    """
    idf = compute_idf(documents)
    vector = map_texts(
        col("text"),
        partial(_vectorize_texts, idf=idf),
        "features array<int>, values array<float>",
        SLICE_BYTES,
    )
    sample = (
        sample_labelled_texts(documents, None, "lang", limits)
        .select("digest", "label", vector.alias("vector"))
        .toArrow()
        .sort_by([("label", "ascending"), ("digest", "ascending")])
    )
    languages, label_starts, labels = np.unique(
        sample["label"].to_numpy(), return_index=True, return_inverse=True
    )
    vectors = [
        (row["features"].values.to_numpy(), row["values"].values.to_numpy())
        for row in sample["vector"]
    ]
    if not vectors:
        return LanguageIdentifier([], idf, np.empty(0, int), np.empty((0, 0)), 1.0)

    is_seen = np.zeros(NUM_FEATURES, bool)
    for features, _ in vectors:
        is_seen[features] = True
    feature_to_row = (np.cumsum(is_seen) - 1).astype(np.int32)
    vectors = [(feature_to_row[features], values) for features, values in vectors]
    holdout_mask = (
        np.arange(len(labels)) - label_starts[labels] + 1
    ) % CALIBRATION_INTERVAL == 0
    train_idx = np.random.default_rng(0).permutation(np.flatnonzero(~holdout_mask))
    shape = (is_seen.sum(), len(languages))
    weights = _fit_ftrl(
        [vectors[row] for row in train_idx], labels[train_idx], shape, config
    )

    logits = [
        values @ weights[rows]
        for (rows, values), is_holdout in zip(vectors, holdout_mask)
        if is_holdout
    ]
    temperature = (
        _fit_temperature(np.array(logits, float), labels[holdout_mask])
        if logits
        else 1.0
    )
    is_active = weights.any(axis=1)
    return LanguageIdentifier(
        list(languages),
        idf,
        np.flatnonzero(is_seen)[is_active],
        weights[is_active],
        temperature,
    )


def _vectorize_texts(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    text_ids, features, values = _tf_idf(texts, idf)
    columns = [pa.array(features.astype(np.int32)), pa.array(values.astype(np.float32))]
    list_arrays = [
        split_into_lists(column, np.bincount(text_ids)) for column in columns
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _fit_ftrl(
    vectors: list[SparseVector],
    labels: np.ndarray,
    shape: tuple[int, int],
    config: FtrlConfig,
) -> np.ndarray:
    """Fit weights with FTRL-Proximal on the softmax loss. Each step updates only the rows for one text's features."""
    z = np.zeros(shape, np.float32)
    grad_sq_sum = np.zeros(shape, np.float32)

    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        denominator = (
            config.smoothing + np.sqrt(grad_sq_sum)
        ) / config.rate + config.l2
        return (np.clip(z, -config.l1, config.l1) - z) / denominator

    for _ in range(config.epochs):
        for (rows, values), label in zip(vectors, labels):
            prev_z = z.take(rows, axis=0)
            prev_sq_sum = grad_sq_sum.take(rows, axis=0)
            weights = compute_weights(prev_z, prev_sq_sum)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sum[rows] = new_sq_sum = prev_sq_sum + gradient * gradient
            z[rows] = (
                prev_z
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / config.rate * weights
            )
    return compute_weights(z, grad_sq_sum)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy.

    Label smoothing prevents perfectly classified texts from driving the temperature to zero.
    """
    targets = np.full(logits.shape, 1 / (len(labels) + logits.shape[1]))
    targets[np.arange(len(labels)), labels] *= len(labels) + 1
    temperatures = np.geomspace(0.05, 20, 241)
    losses = [
        -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability. A quarter of the IDs are held out from training."""
    documents = ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    identifier = train_language_identifier(documents.filter(~held_out))
    prediction = identifier.identify(col("text"))
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )
