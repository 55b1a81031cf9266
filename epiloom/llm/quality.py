"""Text quality: a learned decision list over text statistics, and an attention classifier over passages."""

import operator
import re
import unicodedata
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, greatest, lit, when

from epiloom.llm.text import (
    UTF8_CONTINUATION_PATTERN,
    SLICE_BYTES,
    WHITESPACE,
    classify_characters,
    to_code_points,
    is_oversized_text,
    map_texts,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    split_words,
    iter_text_blocks,
)
from epiloom.llm.training import (
    SampleLimits,
    Weights,
    sample_labelled_texts,
    minimise_with_adam,
    sigmoid,
)
from epiloom.primitives.arrays import columns_to_matrix, split_into_lists
from epiloom.runtime import ensure_parallelism

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

CHARACTER_CLASSES = range(9)
BLANK, LINE_END, LOWER, UPPER, DIGIT, SYMBOL, PAUSE, EXCLAMATION, OTHER = (
    CHARACTER_CLASSES
)
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_letters",
    "n_capitals",
    "n_digits",
)

WORD_PATTERN = re.compile(f"[^{WHITESPACE}]+".encode())
PASSAGE_WORDS = 64
WORD_LENGTH_BINS = 12
WORD_BUCKETS = 64
NUM_PASSAGE_FEATURES = len(CHARACTER_CLASSES) ** 2 + WORD_LENGTH_BINS + WORD_BUCKETS + 3


def _character_class(character: str) -> int:
    class_members = {
        LINE_END: "\n",
        BLANK: WHITESPACE,
        SYMBOL: "#*$%&|<>",
        PAUSE: ".,;:",
        EXCLAMATION: "!?",
    }
    for character_class, members in class_members.items():
        if character in members:
            return character_class
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return DIGIT if character.isdigit() else OTHER


def text_statistics(text: Column) -> Column:
    """Return a struct of exact ``COUNT_FIELDS`` counts for a whole text. All are zero for a null or blank text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` counts words inside
    8-grams that occur more than once, and ``n_echo_words`` counts words that equal the previous word.
    Characters in long texts are counted in blocks. Repeats can occur anywhere, so memory still grows with word count.
    """
    return map_texts(
        text,
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in COUNT_FIELDS),
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points, lengths = to_code_points(texts)
    bins = np.repeat(np.arange(len(texts)) * len(CHARACTER_CLASSES), lengths)
    bins += classify_characters(code_points, _character_class)
    return np.bincount(bins, minlength=len(texts) * len(CHARACTER_CLASSES)).reshape(
        len(texts), -1
    )


def _compute_text_statistics(
    texts: pa.Array, block_bytes: int = SLICE_BYTES
) -> pa.Array:
    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    class_counts = sum(
        map(
            _count_character_classes,
            iter_text_blocks(texts, block_bytes, UTF8_CONTINUATION_PATTERN),
        )
    )

    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    line_text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_keys = np.sort(
        line_text_ids << 32
        | lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )

    words, word_text_ids = split_words(texts)
    word_ids = np.unique(
        word_text_ids << 32 | words.dictionary_encode().indices.to_numpy(),
        return_inverse=True,
    )[1]
    # Use prefix doubling to give identical n-grams the same ID. Word IDs are never shared between texts.
    ngram_ids, ngram_size = word_ids, 1
    while ngram_size < REPEAT_WINDOW:
        ngram_ids = np.unique(
            ngram_ids[:-ngram_size] << 32 | ngram_ids[ngram_size:], return_inverse=True
        )[1]
        ngram_size *= 2
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    in_repeated_ngram = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[offset : offset + len(ngram_ids)] |= is_repeated

    counts = {
        "n_words": count_per_text(word_text_ids),
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, BLANK]
        - class_counts[:, LINE_END],
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": count_per_text(line_keys[~run_start_mask(line_keys)] >> 32),
        "n_repeat_words": count_per_text(word_text_ids[in_repeated_ngram]),
        "n_lines": count_per_text(line_text_ids),
        "n_echo_words": count_per_text(word_text_ids[~run_start_mask(word_ids)]),
        "n_letters": class_counts[:, LOWER] + class_counts[:, UPPER],
        "n_capitals": class_counts[:, UPPER],
        "n_digits": class_counts[:, DIGIT],
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def fails_base_rule(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive, based on its ``text_statistics``."""
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def compute_text_metrics(counts: Column) -> dict[str, Column]:
    """Compute the length-independent ratios of ``text_statistics`` that rules can test. 0 / 0 is treated as zero."""
    ratios = {
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "n_letters"),
        "echo_share": ("n_echo_words", "n_words"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "digit_share": ("n_digits", "word_chars"),
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    return {
        name: counts[numer] / greatest(counts[denom], lit(1))
        for name, (numer, denom) in ratios.items()
    }


class Condition(NamedTuple):
    """A threshold predicate: ``measure > threshold`` if ``above``, else ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, metrics: dict[str, Column | np.ndarray]) -> Column | np.ndarray:
        values = metrics[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first match rejects a text; unmatched texts are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def rejection(self, counts: Column) -> Column:
        """Build one ``CASE`` expression that maps ``text_statistics`` to a rejection reason, or to null if kept."""
        metrics = compute_text_metrics(counts)
        reason = when(fails_base_rule(counts), "too short or repetitive")
        for rule in self.rules:
            matches_rule = reduce(
                operator.and_, [condition.holds(metrics) for condition in rule]
            )
            reason = reason.when(matches_rule, " and ".join(map(str, rule)))
        return reason


def learn_decision_list(
    documents_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = SampleLimits(20_000, 64_000_000),
    max_rules: int = 32,
) -> DecisionList:
    """Learn rules that reject documents whose ``labels_df.quality`` is 0, using sequential covering (Cohen 1995).

    Each rule is grown on two thirds of the rows not covered by earlier rules, and pruned on the other third. Learning
    stops at the first rule with too little support or net benefit, or after ``max_rules``. The list is empty if there
    are no low-quality examples. Duplicate texts count once.
    ``limits`` caps the sample of labelled texts whose statistics are collected.
    """
    metric_cols = compute_text_metrics(text_statistics(col("text")))
    sample = (
        sample_labelled_texts(documents_df, labels_df, "quality", limits)
        .withColumns(metric_cols)
        .drop("text")
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("digest", "ascending")])
    metrics = dict(
        zip(metric_cols, columns_to_matrix([sample[name] for name in metric_cols]).T)
    )
    is_bad = sample["label"].to_numpy() == 0
    sample_weights = sample["weight"].to_numpy()
    benefit = np.where(is_bad, sample_weights, -sample_weights)

    rules = []
    uncovered = np.ones(sample.num_rows, bool)
    while len(rules) < max_rules and (uncovered & is_bad).any():
        in_prune_set = uncovered & (np.cumsum(uncovered) % 3 == 0)
        conditions = _grow_rule(
            metrics, is_bad, sample_weights, uncovered & ~in_prune_set
        )
        if not conditions:
            break
        # Drop trailing conditions only if that improves the score on the pruning set.
        prefix_coverage = (
            np.logical_and.accumulate(
                [condition.holds(metrics) for condition in conditions]
            )
            & uncovered
        )
        pruned_length = len(conditions) - int(
            np.argmax(((prefix_coverage & in_prune_set) @ benefit)[::-1])
        )
        covered = prefix_coverage[pruned_length - 1]
        if (
            (covered & is_bad).sum() < 2
            or benefit[covered].sum() <= 0
            or benefit[covered & in_prune_set].sum() < 0
        ):
            break
        rules.append(tuple(conditions[:pruned_length]))
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    metrics: dict[str, np.ndarray],
    is_bad: np.ndarray,
    sample_weights: np.ndarray,
    covered: np.ndarray,
) -> list[Condition]:
    """Greedily add conditions by information gain, breaking ties by widest margin, until no good row is covered."""
    rule = []
    while (covered & is_bad).any() and (covered & ~is_bad).any():
        bad_weights = (sample_weights * is_bad)[covered]
        all_weights = sample_weights[covered]
        best_condition, best_score = None, (0.0, np.inf)
        for name, column in metrics.items():
            values, bins = np.unique(column[covered], return_inverse=True)
            if len(values) < 2:
                continue
            bad_below = np.cumsum(np.bincount(bins, bad_weights))
            all_below = np.cumsum(np.bincount(bins, all_weights))
            margins = np.diff(values) / (values[-1] - values[0])
            sides = {
                False: (bad_below, all_below),
                True: (bad_below[-1] - bad_below, all_below[-1] - all_below),
            }
            for above, (hits, total) in sides.items():
                precision = np.maximum(hits[:-1] / total[:-1], 1e-12)
                gains = np.round(
                    hits[:-1]
                    / bad_weights.sum()
                    * np.log2(precision * all_weights.sum() / bad_weights.sum()),
                    9,
                )
                split_index = np.lexsort([margins, gains])[-1]
                if (gains[split_index], margins[split_index]) > best_score:
                    best_condition = Condition(
                        name, above, float(values[split_index : split_index + 2].mean())
                    )
                    best_score = gains[split_index], margins[split_index]
        if best_condition is None or best_condition in rule:
            break
        rule.append(best_condition)
        covered = covered & best_condition.holds(metrics)
    return rule


@dataclass(frozen=True)
class PassageAttention:
    """A classifier that models a document as a bag of passages, pooled by gated attention (Ilse et al. 2018)."""

    weights: Weights

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score``, the probability of good quality, and the ``attention`` weight of each passage.

        The whole text is split evenly into passages of at most 64 words. A null or blank text is scored as one empty
        passage, and identical texts get identical scores. Long texts are processed in batches of passages, so memory
        use stays within a few times the text size, unless individual words are megabytes long.
        """
        return map_texts(text, self._assess, "score double, attention array<float>")

    def _assess(self, texts: pa.Array) -> pa.Array:
        features, bag_sizes = _extract_passage_features(texts)
        activations = _attention_forward(self.weights, features, bag_sizes)
        attention = split_into_lists(
            pa.array(activations.attention.astype(np.float32)), bag_sizes
        )
        return pa.StructArray.from_arrays(
            [activations.scores, attention], ["score", "attention"]
        )


def _extract_passage_features(
    texts: pa.Array, block_bytes: int = SLICE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text."""
    if not is_oversized_text(texts, block_bytes):
        return _featurize_passages(texts)
    passages = _split_into_passages(texts[0].as_buffer())
    blocks = [
        _featurize_passages(passages[rows])[0]
        for rows in iter_batch_slices(passages, block_bytes)
    ]
    return np.vstack(blocks), np.array([len(passages)])


def _split_into_passages(text: pa.Buffer) -> pa.Array:
    """Split one text into passages without copying its bytes. Each passage keeps its trailing whitespace."""
    word_starts = np.fromiter(
        (word.start() for word in WORD_PATTERN.finditer(text)), np.int32
    )
    num_passages = max(1, -(-len(word_starts) // PASSAGE_WORDS))
    first_word_indices = -(
        -np.arange(1, num_passages) * len(word_starts) // num_passages
    )
    offsets = np.concatenate(
        [[0], word_starts[first_word_indices], [text.size]]
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.string(), num_passages, [None, pa.py_buffer(offsets), text]
    )


def _featurize_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-passage frequencies of character class bigrams, word lengths, hashed words and repeated words."""
    words, word_text_ids = split_words(texts)
    word_counts = np.bincount(word_text_ids, minlength=len(texts))
    bag_sizes = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    local_passage_ids = (
        concat_ranges(0, word_counts)
        * bag_sizes[word_text_ids]
        // word_counts[word_text_ids]
    )
    word_passage_ids = (np.cumsum(bag_sizes) - bag_sizes)[
        word_text_ids
    ] + local_passage_ids

    def compute_frequencies(
        passage_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + bins, minlength=bag_sizes.sum() * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    # Form bigrams by pairing each character of a word with the character after it.
    newline = pa.scalar("\n", texts.type)
    empty_string = pa.scalar("", texts.type)
    code_points, _ = to_code_points(
        pc.binary_join_element_wise(texts, empty_string, newline)
    )
    classes = classify_characters(code_points, _character_class)
    class_bigrams = (classes[:-1] * len(CHARACTER_CLASSES) + classes[1:])[
        classes[:-1] > LINE_END
    ]
    word_lengths = pc.utf8_length(words).to_numpy()

    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.int64, len(vocabulary))
        % WORD_BUCKETS
    )
    passage_word_keys = word_passage_ids << 32 | word_ids
    features = [
        np.sqrt(
            compute_frequencies(
                np.repeat(word_passage_ids, word_lengths),
                class_bigrams,
                len(CHARACTER_CLASSES) ** 2,
            )
        ),
        compute_frequencies(
            word_passage_ids,
            np.minimum(word_lengths, WORD_LENGTH_BINS) - 1,
            WORD_LENGTH_BINS,
        ),
        compute_frequencies(word_passage_ids, buckets[word_ids], WORD_BUCKETS),
        compute_frequencies(word_passage_ids, run_start_mask(passage_word_keys), 2)[
            :, :1
        ],
        compute_frequencies(
            word_passage_ids, run_start_mask(np.sort(passage_word_keys)), 2
        )[:, :1],
        np.bincount(word_passage_ids, minlength=bag_sizes.sum())[:, None]
        / PASSAGE_WORDS,
    ]
    return np.hstack(features, dtype=np.float32), bag_sizes


class _Activations(NamedTuple):
    passages: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    documents: np.ndarray
    scores: np.ndarray


def _attention_forward(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
) -> _Activations:
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    passages = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(passages @ weights["content"])
    gate = sigmoid(passages @ weights["gate"])
    attention_logits = (content * gate) @ weights["interest"]
    attention = np.exp(
        attention_logits
        - np.repeat(np.maximum.reduceat(attention_logits, bag_starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
    documents = np.add.reduceat(attention[:, None] * passages, bag_starts)
    scores = sigmoid(documents @ weights["output"] + weights["output_bias"])
    return _Activations(passages, content, gate, attention, documents, scores)


def _attention_gradient(
    weights: Weights,
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Weights:
    """Compute the gradient of the document-level cross-entropy loss, weighted by ``sample_weights``."""
    passages, content, gate, attention, documents, scores = _attention_forward(
        weights, features, bag_sizes
    )
    errors = (scores - labels) * sample_weights
    d_pooled = np.repeat(np.outer(errors, weights["output"]), bag_sizes, axis=0)
    d_attention_logits = attention * np.sum(
        d_pooled * (passages - np.repeat(documents, bag_sizes, axis=0)), axis=1
    )
    d_gated = np.outer(d_attention_logits, weights["interest"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_passages = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_passages *= 1 - passages**2
    return {
        "encoder": features.T @ d_passages,
        "encoder_bias": d_passages.sum(axis=0),
        "content": passages.T @ d_content,
        "gate": passages.T @ d_gate,
        "interest": d_attention_logits @ (content * gate),
        "output": errors @ documents,
        "output_bias": errors.sum(keepdims=True),
    }


def train_passage_attention(
    documents_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = SampleLimits(),
    hidden_size: int = 32,
    steps: int = 600,
    seed: int = 42,
) -> PassageAttention:
    """Jointly train the passage encoder, attention and output layers on document-level ``labels_df.quality``.

    ``limits`` caps the sample of labelled texts whose passages are collected. If it is empty, every text scores 0.5.
    """

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        features, bag_sizes = _extract_passage_features(texts)
        return split_into_lists(
            pa.array(features.ravel()), bag_sizes * NUM_PASSAGE_FEATURES
        )

    sample = (
        sample_labelled_texts(documents_df, labels_df, "quality", limits)
        .select(
            "digest",
            "label",
            "weight",
            map_texts(col("text"), extract_flat_features, "array<float>").alias(
                "passages"
            ),
        )
        .toArrow()
        .sort_by([("digest", "ascending"), ("label", "ascending")])
    )
    rng = np.random.default_rng(seed)
    initial_weights = {
        "encoder": rng.normal(0, 0.1, (NUM_PASSAGE_FEATURES, hidden_size)),
        "encoder_bias": np.zeros(hidden_size),
        "content": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size // 2)),
        "gate": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size // 2)),
        "interest": np.zeros(hidden_size // 2),
        "output": np.zeros(hidden_size),
        "output_bias": np.zeros(1),
    }
    if not sample.num_rows:
        return PassageAttention(initial_weights)

    features = (
        pc.list_flatten(sample["passages"]).to_numpy().reshape(-1, NUM_PASSAGE_FEATURES)
    )
    bag_sizes = (
        pc.list_value_length(sample["passages"]).to_numpy() // NUM_PASSAGE_FEATURES
    )
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    is_good = sample["label"].to_numpy() == 1
    sample_weights = sample["weight"].to_numpy()

    def compute_gradient(weights: Weights) -> Weights:
        bags = rng.integers(sample.num_rows, size=64)
        rows = concat_ranges(bag_starts[bags], bag_sizes[bags])
        batch_weights = sample_weights[bags] / sample_weights[bags].sum()
        grads = _attention_gradient(
            weights, features[rows], bag_sizes[bags], is_good[bags], batch_weights
        )
        return {name: grad + 1e-4 * weights[name] for name, grad in grads.items()}

    return PassageAttention(
        minimise_with_adam(initial_weights, compute_gradient, steps, rate=0.01)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rule and the rules learned from the labels."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    decision_list = learn_decision_list(
        documents_df, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    counts = col("counts")
    return (
        ensure_parallelism(documents_df)
        .select("doc_id", text_statistics(col("text")).alias("counts"))
        .select(
            "doc_id",
            "counts.n_words",
            "counts.word_chars",
            "counts.n_symbols",
            "counts.n_dup_lines",
            "counts.n_repeat_words",
            fails_base_rule(counts).alias("base_failed"),
            decision_list.rejection(counts).isNull().alias("kept"),
            decision_list.rejection(counts).alias("rejected_by"),
        )
    )


BASE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS window_words
    FROM numbered),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(window_words) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, window_words) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(8) AS steps(back) GROUP BY doc_id),
copied_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(copied_lines.n, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN copied_lines USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality. Labels for a third of the IDs are held out."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    classifier = train_passage_attention(
        documents_df,
        spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out),
    )
    return (
        ensure_parallelism(documents_df)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            classifier.assess(col("text"))["score"].alias("score"),
        )
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )
