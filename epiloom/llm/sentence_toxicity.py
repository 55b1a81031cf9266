"""Toxicity classification using a support vector machine (SVM) on the sentence kernel, with Nystrom landmarks.

The model uses no blocklist or spelling correction. The kernel alone matches insults with gaps or inserted characters,
and the training data is augmented with such spellings so that they fall on the toxic side of the margin.
"""

import random
from dataclasses import dataclass, replace
from functools import cached_property
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, xxhash64

from epiloom.llm.sentence_kernel import LandmarkIndex, SentenceKernel, split_sentences
from epiloom.llm.text import map_texts, split_words
from epiloom.llm.toxicity import (
    select_landmarks,
    fit_svm,
    fit_pooling,
    compute_pooling_features,
)
from epiloom.llm.training import SampleLimits, sample_labelled_texts, sigmoid
from epiloom.primitives.arrays import split_into_lists
from epiloom.runtime import ensure_parallelism

# Longer words are still scored but never become landmarks, which bounds the size of the landmark trie.
MAX_LANDMARK_LENGTH = 32
RELABEL_ITERATIONS = 3
OBFUSCATION_SEED = 42


@dataclass(frozen=True)
class SentenceSvm:
    """An SVM whose sentence margin is ``bias`` plus the ``landmarks`` kernel values weighted by ``coefficients``.

    ``pooling`` holds the logistic regression weights that combine a text's margins into its score.
    """

    kernel: SentenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float
    pooling: np.ndarray

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score``, the probability that the text is toxic, and the per-sentence ``margins``.

        A positive margin indicates a toxic sentence. A text that is null or has no letters has no sentences, and is
        scored as a text with no toxic sentence. The result is deterministic and depends on no other column. Long texts
        are not truncated, and use memory of a few times their size.
        """
        return map_texts(text, self._assess, "score double, margins array<float>")

    def _assess(self, texts: pa.Array) -> pa.Array:
        sentences = split_sentences(texts)
        margins = self._margins(sentences.flatten())
        counts = sentences.value_lengths().to_numpy()
        scores = sigmoid(compute_pooling_features(margins, counts) @ self.pooling)
        margins_by_text = split_into_lists(pa.array(margins.astype(np.float32)), counts)
        return pa.StructArray.from_arrays(
            [scores, margins_by_text], ["score", "margins"]
        )

    def _margins(self, sentences: pa.Array) -> np.ndarray:
        return self.bias + self._index.weighted_sums(sentences, self.coefficients)

    @cached_property
    def _index(self) -> LandmarkIndex:
        """Build the index lazily in the task, because the trie is a thousand times larger than the landmarks."""
        return LandmarkIndex(self.kernel, self.landmarks)


def train_sentence_svm(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(20_000, 8_000_000),
    **fit_kwargs,
) -> SentenceSvm:
    """Train on ``labels.toxic`` for texts of one or more sentences. ``fit_kwargs`` are passed to ``fit_examples``.

    ``limits`` caps the labelled sample collected to the driver. Texts are deduplicated and null labels are ignored.
    """
    sample = (
        sample_labelled_texts(documents, labels, "toxic", limits)
        .withColumn("text", map_texts(col("text"), split_sentences, "array<string>"))
        .withColumn("draw", xxhash64("digest", "label"))
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() == 1
    return fit_examples(
        texts.cast(pa.list_(pa.string())),
        is_toxic,
        sample["weight"].to_numpy(),
        **fit_kwargs,
    )


def fit_examples(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    max_sentences: int = 60_000,
    landmark_count: int = 256,
    kernel: SentenceKernel = SentenceKernel(),
    cost: float = 4.0,
) -> SentenceSvm:
    """Fit the SVM on the first ``texts`` (lists of sentences), up to a total of ``max_sentences`` sentences.

    Landmarks and pooling weights are learnt from all texts. If either class has no landmark candidates, the model
    scores every text with the prior, i.e. the fraction of toxic examples.
    """
    counts = texts.value_lengths().to_numpy()
    candidates = _extract_landmark_candidates(texts)
    is_eligible = (counts > 0) & (counts <= max_sentences)
    train_ids = np.flatnonzero(
        is_eligible & (np.cumsum(counts * is_eligible) <= max_sentences)
    )
    has_candidates = candidates.flatten().value_lengths().to_numpy() > 0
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
    if len(set(is_toxic[train_ids][has_candidates[train_ids]])) < 2:
        return SentenceSvm(kernel, pa.array([], pa.string()), np.empty(0), -1.0, prior)

    landmarks = select_landmarks(candidates, is_toxic, landmark_count, kernel)
    coefficients, bias = _fit_multi_instance_svm(
        texts.take(train_ids),
        is_toxic[train_ids],
        LandmarkIndex(kernel, landmarks),
        cost,
    )
    model = SentenceSvm(kernel, landmarks, coefficients, bias, prior)
    pooling_features = compute_pooling_features(model._margins(texts.flatten()), counts)
    return replace(
        model,
        pooling=fit_pooling(
            pooling_features, is_toxic, sample_weights / sample_weights.mean()
        ),
    )


def _extract_landmark_candidates(texts: pa.Array) -> pa.Array:
    """For each text, return one nested list of its lowercased words of up to ``MAX_LANDMARK_LENGTH`` characters."""
    words, sentence_ids = split_words(pc.utf8_lower(texts.flatten()))
    is_short = pc.utf8_length(words).to_numpy() <= MAX_LANDMARK_LENGTH
    text_ids = pc.list_parent_indices(texts).to_numpy()[sentence_ids[is_short]]
    words_by_text = split_into_lists(
        words.filter(is_short), np.bincount(text_ids, minlength=len(texts))
    )
    return split_into_lists(words_by_text, np.ones(len(texts), int))


def _fit_multi_instance_svm(
    texts: pa.Array, is_toxic: np.ndarray, index: LandmarkIndex, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a multi-instance SVM and return the landmark coefficients and the bias.

    All sentences of a non-toxic text are negative examples. Those of a toxic text all start as positives; after each
    fit, only its highest-margin sentence and those with a positive margin are used to refit (Andrews et al. 2002).
    The final fit is augmented with an obfuscated copy of each toxic sentence.
    """
    eigvals, eigvecs = np.linalg.eigh(index.gram_matrix())
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )

    def compute_nystrom_features(sentences: pa.Array) -> np.ndarray:
        features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
        for rows, block in index.blocks(sentences):
            features[rows, :-1] = block.astype(np.float32) @ whitening
        return features

    sentences = texts.flatten()
    counts = texts.value_lengths().to_numpy()
    features, in_toxic_text = compute_nystrom_features(sentences), np.repeat(
        is_toxic, counts
    )
    labels = np.where(in_toxic_text, 1, -1)
    is_positive = in_toxic_text
    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(RELABEL_ITERATIONS):
        weights = fit_svm(features, labels, is_positive | ~in_toxic_text, cost, weights)
        margins = features @ weights
        max_margins = np.maximum.reduceat(margins, np.cumsum(counts) - counts)
        is_positive = in_toxic_text & (
            (margins > 0) | (margins == np.repeat(max_margins, counts))
        )

    obfuscated_features = compute_nystrom_features(
        obfuscate_sentences(sentences.filter(in_toxic_text & (margins > 0)))
    )
    obfuscated_labels = np.ones(len(obfuscated_features), bool)
    features, labels = np.vstack([features, obfuscated_features]), np.append(
        labels, obfuscated_labels
    )
    weights = fit_svm(
        features,
        labels,
        np.append(is_positive | ~in_toxic_text, obfuscated_labels),
        cost,
        weights,
    )
    return (whitening @ weights[:-1]).astype(float), float(weights[-1])


def obfuscate_sentences(sentences: pa.Array, seed: int = OBFUSCATION_SEED) -> pa.Array:
    """Insert a random letter, a space or two repeats of a letter into every word of each sentence."""
    rng = random.Random(seed)

    def obfuscate_word(word: str) -> str:
        pos = rng.randint(1, len(word))
        return (
            word[:pos]
            + rng.choice([rng.choice(ascii_lowercase), " ", 2 * word[pos - 1]])
            + word[pos:]
        )

    return pa.array(
        [
            f" {' '.join(map(obfuscate_word, sentence.split()))} "
            for sentence in sentences.to_pylist()
        ],
        pa.string(),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic sentence count. Labels for 20% of the IDs are held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_sentence_svm(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    prediction = model.assess(col("text"))
    return ensure_parallelism(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["score"].alias("score"),
        (prediction["score"] >= 0.5).cast("int").alias("predicted"),
        size(F.filter(prediction["margins"], lambda margin: margin > 0)).alias(
            "n_toxic_sentences"
        ),
    )
