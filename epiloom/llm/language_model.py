"""Train a corpus-wide n-gram language model, stored as a sharded Elias-Fano trie, and score texts with it.

A text is tokenized into ASCII-lowercased words followed by one end marker. With ``c`` denoting training counts:

    P(w)     = (c(w) + 0.1) / (N + 0.1 (V + 1))
    P(w | h) = max(c(h w) - discount, 0) / c(h) + backoff(h) P(w | h without its first word)

``backoff(h)`` is the probability mass freed by discounting, so every distribution sums to one. The default discount is
the standard 0.75. Because it is below one, every n-gram in the corpus keeps some mass and has a node, even singletons.

Training uses two range-partitioned shuffles (Heafield et al. 2013). Prefix order co-locates an n-gram with its context,
which yields the discounted probability and the back-off weight. Suffix order (last word first) co-locates it with its
suffixes, which yields the interpolated probability; this is also the trie order. Ranges hold equal numbers of tokens
and may split a frequent word, so neither the model, its vocabulary, nor any single context has to fit on one machine.
A task holds one range or shard, or a few megabytes of whole texts; a longer text needs about 20x its size in memory.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rand,
    reverse,
    spark_partition_id,
    xxhash64,
)

from epiloom.llm.ngram_rows import (
    BEGIN,
    END,
    FIRST_WORD,
    HASHED_KEY_OFFSET,
    PACKET_SCHEMA,
    PAD,
    NUM_SHORT_KEYS,
    Columns,
    pack_rows,
    encode_varints,
    rank_keys,
    search_rows,
    argsort_rows,
    unpack_column,
    unpack_keys,
    decode_varints,
)
from epiloom.llm.text import (
    is_oversized_text,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    split_words,
    iter_text_blocks,
)
from epiloom.llm.trie import TrieLevel, Trie, write_trie
from epiloom.primitives.arrays import matrix_to_lists, split_into_lists
from epiloom.runtime import new_work_dir, short_lived_shuffles, ensure_parallelism
from epiloom.sources.storage import create_df_from_records, work_table

PSEUDO_COUNT = 0.1

# Frequent words and range bounds are estimated from a sample. They affect performance, never the scores.
SAMPLE_BYTES = 64 << 20
SAMPLE_FRACTION = 0.01
SAMPLES_PER_RANGE = 64
RANGES_PER_SHARD = 2
# Each range's bound and edges (about 100 bytes) are collected and sent to every task. Past this cap, ranges get larger.
MAX_RANGES = 500_000

SLICE_BYTES = 3 << 20
WINDOWS_AT_ONCE = 1 << 20
# Number of windows per trie traversal. The windows are sorted, so their nodes have good memory locality.
WINDOW_BATCH_SIZE = 1 << 15
# Shard building and scoring each run in this many waves, so only part of either shuffle is on disk at a time.
NUM_WAVES = 3

# A row holds a range's nodes of one ``length`` for one ``shard``, or the range's summary if wave is -1. The contexts of
# a range's first and last window may span other ranges, so the summary lists these boundary contexts as ``edges``.
_EDGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "number": pa.int64(),
            "ngram": pa.list_(pa.int64()),
            "tally": pa.list_(pa.int64()),
        }
    )
)
_NODE_SCHEMA = f"""
    wave long, shard long, length long, {PACKET_SCHEMA}, tokens long, words long,
    edges array<struct<number: long, ngram: array<long>, tally: array<long>>>"""
_NODE_TYPES = dict.fromkeys(["wave", "shard", "length", "size"], pa.int64())
_NODE_TYPES |= {
    "columns": pa.list_(pa.binary()),
    "tokens": pa.int64(),
    "words": pa.int64(),
    "edges": _EDGES_ARROW_TYPE,
}


@dataclass(frozen=True)
class WordKeys:
    """Lookup table from the sorted ``hashes`` of frequent words to their ``short`` keys."""

    hashes: np.ndarray
    short: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordKeys":
        """Load a model's frequent words (at most ``NUM_SHORT_KEYS``) and assign keys by descending count."""
        frequent_words = spark.read.parquet(f"{folder}/frequent_words").toArrow()
        hashes = np.append(
            frequent_words.sort_by([("count", "descending"), ("hash", "ascending")])[
                "hash"
            ].to_numpy(),
            PAD,
        )
        return cls(np.sort(hashes), np.argsort(hashes).astype(np.int32) + FIRST_WORD)

    def window_blocks(
        self, texts: pa.Array, order: int, backwards: bool = False
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        """Yield a slice's ``sorted_windows``. A long text is split into blocks, each with the windows ending in it."""
        if not is_oversized_text(texts, SLICE_BYTES):
            yield self.sorted_windows(texts, order, backwards)
            return
        overlap = []
        start = 0
        lag = 0 if backwards else order - 1
        for block in iter_text_blocks(texts, SLICE_BYTES):
            extended = pa.array([" ".join([*overlap, block[0].as_py()])])
            words = split_words(extended)[0]
            if (end := len(words) + 1 - lag) > start:
                yield self.sorted_windows(extended, order, backwards, slice(start, end))
            overlap = words[max(len(words) + 1 - order, 0) :].to_pylist()
            start = max(len(overlap) + 1 - lag, 0)
        yield self.sorted_windows(
            pa.array([" ".join(overlap)]), order, backwards, slice(start, None)
        )

    def sorted_windows(
        self,
        texts: pa.Array,
        order: int,
        backwards: bool = False,
        position_slice: slice = slice(None),
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the sorted sliding windows of ``order`` tokens in ``rank_keys`` format, and each row's text index.

        Windows extend forwards, or ``backwards``, from every position. Each text is prefixed with a begin marker, and
        windows that run past a marker are padded with ``PAD``. ``position_slice`` selects positions, markers included.
        """
        hashes, word_ids, text_indices = _hash_words(texts)
        hash_sort_idx = np.argsort(hashes)
        slots = np.empty_like(hash_sort_idx)
        slots[hash_sort_idx] = np.searchsorted(self.hashes[:-1], hashes[hash_sort_idx])
        keys = np.where(self.hashes[slots] == hashes, self.short[slots], hashes)
        keys, ranks = np.unique(
            np.concatenate([[PAD, END, BEGIN], keys]), return_inverse=True
        )

        sizes = np.bincount(text_indices, minlength=len(texts)) + 2
        starts = np.cumsum(sizes + order) - sizes
        tokens = np.full((sizes + order).sum() + order, PAD, np.int32)
        tokens[concat_ranges(starts + 1, sizes - 2)] = (
            ranks[FIRST_WORD:].astype(np.int32).take(word_ids)
        )
        tokens[starts], tokens[starts + sizes - 1] = BEGIN, END

        positions = concat_ranges(starts, sizes)[position_slice]
        step = -1 if backwards else 1
        windows = [
            np.roll(tokens, -step * offset)[positions] for offset in range(order)
        ]
        sort_idx = argsort_rows(windows)
        window_text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[
            position_slice
        ]
        return (
            keys,
            [column[sort_idx] for column in windows],
            window_text_indices[sort_idx],
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words, and the dictionary index and text index of each word occurrence."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return (
        (hashes >> 2).astype(np.int64) | HASHED_KEY_OFFSET,
        encoded.indices.to_numpy(),
        text_indices,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model. Shard k holds the n-grams, in suffix order, from ``bounds[k]`` up to the next bound."""

    word_keys: WordKeys
    bounds: np.ndarray
    paths: Sequence[str | None]
    train_tokens: int
    unseen_probability: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the metadata of a model saved by ``train_language_model``. The shard files are not read."""
        _, bounds, paths = zip(
            *sorted(spark.read.parquet(f"{folder}/shards").collect())
        )
        totals = spark.read.parquet(f"{folder}/totals").first()
        return cls(WordKeys.load(spark, folder), np.array(bounds), paths, *totals)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents, returning ``(doc_id, n_tokens, n_known, base_score, score)`` for each input row.

        ``score`` is the log10 probability of the whole text, with a quantisation error of at most 0.001 per token.
        ``base_score`` is the exact value under the unigram model ``P(w)``. ``n_known`` counts in-vocabulary tokens.
        A null text is scored as just its end marker. A model trained on no documents gives every token probability 1.
        As in training, long texts are processed in blocks split at word boundaries.
        """
        input_df = documents.select(
            "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
        )
        wave_col = pmod(xxhash64("doc_id"), lit(NUM_WAVES))
        with short_lived_shuffles(documents.sparkSession):
            scored_dfs = [
                work_table(self._score_wave(input_df.filter(wave_col == wave)))
                for wave in range(NUM_WAVES)
            ]
        return reduce(DataFrame.union, scored_dfs)

    def _score_wave(self, rows: DataFrame) -> DataFrame:
        """Query the shards for each *bundle* (batch of texts) and sum the partial scores by bundle and text index.

        This avoids a join on id and keeps duplicate rows separate. Sorting makes the bundles deterministic when a
        task is retried, regardless of the order in which it reads its rows.
        """
        id_type = rows.schema["doc_id"].dataType.simpleString()
        bundle_schema = f"bundle long, texts long, ids array<{id_type}>"
        return (
            rows.sortWithinPartitions("doc_id", "text")
            .mapInArrow(self._ask, f"{bundle_schema}, shard long, {PACKET_SCHEMA}")
            # Shards are read-only, so requests to a hot shard can be split across any number of tasks.
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                self._answer,
                f"{bundle_schema}, counts binary, base_scores array<double>, scores array<double>",
            )
            .groupBy("bundle")
            .applyInArrow(
                _sum_shard_scores,
                f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double",
            )
        )

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-shard request packets of windows and their text indices. One packet per bundle carries the ids."""
        bundles = (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"], SLICE_BYTES)
        )
        for bundle_id, bundle in enumerate(
            bundles, TaskContext.get().partitionId() << 32
        ):
            blocks = self.word_keys.window_blocks(
                bundle["text"], self.bounds.shape[1], backwards=True
            )
            for block_idx, (keys, windows, text_indices) in enumerate(blocks):
                sizes = np.diff(
                    search_rows(keys, windows, self.bounds), append=len(text_indices)
                )
                shards = np.flatnonzero(sizes)
                has_ids = (
                    np.arange(len(shards)) == len(text_indices) % len(shards)
                ) & (block_idx == 0)
                metadata = {
                    "bundle": np.full(len(shards), bundle_id),
                    "texts": np.full(len(shards), len(bundle)),
                    "ids": split_into_lists(bundle["doc_id"], has_ids * len(bundle)),
                    "shard": shards,
                }
                yield pa.record_batch(
                    metadata
                    | pack_rows(
                        (keys[column] for column in windows),
                        [text_indices],
                        sizes[shards],
                    )
                )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            cumulative_sizes = np.cumsum(batch["size"].to_numpy())
            chunk_ids = (
                cumulative_sizes - cumulative_sizes[np.searchsorted(shards, shards)]
            ) // WINDOWS_AT_ONCE
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(shards, chunk_ids)), len(batch)]
            ):
                yield self._look_up(self.paths[shards[start]], batch[start:end])

    def _look_up(self, path: str | None, requests: pa.RecordBatch) -> pa.RecordBatch:
        """Return per-text sums for each packet. A window gets its longest match's score, or the unseen-word score."""
        order = self.bounds.shape[1]
        unseen_log_prob = math.log10(self.unseen_probability)
        keys, windows = rank_keys(unpack_keys(requests, order))
        packet_keys = np.repeat(
            np.arange(len(requests)) << 32, requests["size"].to_numpy()
        )
        group_keys = pa.array(
            packet_keys | unpack_column(requests, order)
        ).dictionary_encode()
        is_token = (keys != BEGIN)[windows[0]]
        counts = np.zeros(len(is_token))
        scores = is_token * unseen_log_prob
        if path:
            trie = Trie(path)
            word_ids = trie.word_numbers(keys)
            for batch_indices in np.array_split(
                argsort_rows(windows), len(scores) // WINDOW_BATCH_SIZE + 1
            ):
                for level, (rows, nodes) in enumerate(
                    trie.walk([word_ids[column[batch_indices]] for column in windows])
                ):
                    scores[batch_indices[rows]] = trie.logarithms(level, nodes)
                    if level == 0:
                        counts[batch_indices[rows]] = trie.counts(nodes)

        sum_by_group = partial(
            np.bincount, group_keys.indices.to_numpy().astype(np.intp)
        )
        packet_indices, text_indices = np.divmod(
            group_keys.dictionary.to_numpy(), 1 << 32
        )
        text_stats = np.column_stack(
            [
                text_indices,
                sum_by_group(is_token),
                sum_by_group(is_token & (counts > 0)),
            ]
        ).astype(np.int64)
        base_scores = sum_by_group(
            is_token * (unseen_log_prob + np.log10(1 + counts / PSEUDO_COUNT))
        )
        sizes = np.bincount(packet_indices)
        results = {
            "counts": encode_varints(text_stats.ravel(), 3 * sizes),
            "base_scores": split_into_lists(pa.array(base_scores), sizes),
            "scores": split_into_lists(pa.array(sum_by_group(scores)), sizes),
        }
        return pa.record_batch(
            {name: requests[name] for name in ("bundle", "texts", "ids")} | results
        )


def _sum_shard_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts and scores from all shards for each text in a bundle."""
    ids, sums = [], 0
    for batch in batches:
        text_indices, *token_counts = decode_varints(batch["counts"]).reshape(-1, 3).T
        metrics = [
            *token_counts,
            batch["base_scores"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        ]
        sums += np.array(
            [
                np.bincount(text_indices, metric, batch["texts"][0].as_py())
                for metric in metrics
            ]
        )
        ids.append(batch["ids"].flatten())
    columns = [pa.concat_arrays(ids), *sums[:2].astype(np.int64), *sums[2:]]
    yield pa.record_batch(
        columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    )


def train_language_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 0.75,
    range_bytes: int = 6_000_000,
) -> LanguageModel:
    """Count the n-grams in each full ``text``, apply smoothing, and write the sharded trie.

    A task counts one range at a time. A range holds the tokens of ``range_bytes`` of text and needs about 30x that
    in memory. ``folder`` must be new, and on a file system shared by all executors and accessible to Arrow. Duplicate
    rows are counted each time they occur. A task that runs twice writes two files, but the model references only one.

    A ``discount`` of one or more prunes the model: n-grams with ``count <= discount`` get no mass and no node.
    """
    if order < 1 or discount <= 0:
        raise ValueError("order must be at least 1, and discount must be positive")
    spark = documents.sparkSession
    texts = documents.select(make_valid_utf8(coalesce("text", lit(""))).alias("text"))
    text_bytes = (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 1
    )
    num_ranges = min(MAX_RANGES, math.ceil(text_bytes / range_bytes))

    with _temp_directory(spark) as temp_dir:
        # Split the sample: computing bounds from the frequent-word texts would put all rare words in the last range.
        fraction = min(1.0, max(SAMPLE_FRACTION, SAMPLE_BYTES / text_bytes))
        texts.sample(fraction, seed=42).withColumn(
            "for_bounds", rand(7) < 0.25
        ).write.parquet(f"{temp_dir}/sample")
        sample_df = spark.read.parquet(f"{temp_dir}/sample")
        (
            sample_df.filter(~col("for_bounds"))
            .mapInArrow(_count_words, "hash long, count long")
            .groupBy("hash")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"), "hash")
            .limit(NUM_SHORT_KEYS)
            .write.parquet(f"{folder}/frequent_words")
        )
        word_keys = WordKeys.load(spark, folder)
        samples_per_byte = (
            SAMPLES_PER_RANGE * num_ranges / (0.25 * fraction * text_bytes)
        )
        sample_windows = partial(
            _sample_windows, word_keys=word_keys, order=order, per_byte=samples_per_byte
        )
        sampled_ngrams = (
            sample_df.filter(col("for_bounds"))
            .mapInArrow(sample_windows, "ngram array<long>")
            .checkpoint()
        )
        range_bounds = _bounds(sampled_ngrams, num_ranges, order)
        reversed_ngrams = sampled_ngrams.select(reverse("ngram").alias("ngram")).filter(
            col("ngram")[0] != PAD
        )
        shard_bounds = _bounds(
            reversed_ngrams, math.ceil(num_ranges / RANGES_PER_SHARD), order
        )

        def count_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _count_range_ngrams(
                *_merge_windows(batches, order), discount, shard_bounds
            )

        partition_windows = partial(
            _partition_windows, word_keys=word_keys, bounds=range_bounds
        )
        (
            texts.mapInArrow(partition_windows, f"range long, {PACKET_SCHEMA}")
            .groupBy("range")
            .applyInArrow(count_range, _NODE_SCHEMA)
            .write.option("parquet.enable.dictionary", False)
            .parquet(f"{temp_dir}/nodes", partitionBy="wave", compression="zstd")
        )

        def read_nodes(wave: int) -> DataFrame:
            return (
                spark.read.schema(_NODE_SCHEMA)
                .parquet(f"{temp_dir}/nodes")
                .filter(col("wave") == wave)
            )

        summaries = read_nodes(-1).select("tokens", "words", "edges").collect()
        edges = [edge for summary in summaries for edge in summary.edges]
        train_tokens = sum(summary.tokens for summary in summaries)
        vocab_size = sum(summary.words for summary in summaries) + len(
            {edge.ngram[0] for edge in edges} - {BEGIN}
        )
        unseen_prob = PSEUDO_COUNT / (train_tokens + PSEUDO_COUNT * (vocab_size + 1))
        smoother, paths = (
            _TrieSmoother(
                order, discount, unseen_prob, _merge_edge_counts(edges, discount)
            ),
            {},
        )

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield smoother.write_shard(
                pa.Table.from_batches(batches),
                f"{folder}/tries/{uuid.uuid4().hex}.arrow",
            )

        for wave in range(min(NUM_WAVES, len(shard_bounds))):
            by_shard = (
                read_nodes(wave)
                .select("shard", "length", "size", "columns")
                .groupBy("shard")
            )
            by_shard.applyInArrow(write_shard, "shard long, path string").write.parquet(
                f"{temp_dir}/paths/{wave}"
            )
            paths |= dict(spark.read.parquet(f"{temp_dir}/paths/{wave}").collect())
            _remove_temp_path(spark, f"{temp_dir}/nodes/wave={wave}")

    shards = [
        {"shard": n, "bound": bound, "path": paths.get(n)}
        for n, bound in enumerate(shard_bounds.tolist())
    ]
    totals = [{"train_tokens": train_tokens, "unseen_probability": unseen_prob}]
    create_df_from_records(
        spark, shards, "shard long, bound array<long>, path string"
    ).write.parquet(f"{folder}/shards")
    create_df_from_records(
        spark, totals, "train_tokens long, unseen_probability double"
    ).write.parquet(f"{folder}/totals")
    return LanguageModel(
        word_keys,
        shard_bounds,
        [shard["path"] for shard in shards],
        train_tokens,
        unseen_prob,
    )


@contextmanager
def _temp_directory(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared directory for a training run's intermediate tables, and delete it on exit."""
    folder = new_work_dir(spark, "ngrams")
    try:
        with short_lived_shuffles(spark):
            yield folder
    finally:
        _remove_temp_path(spark, folder)


def _remove_temp_path(spark: SparkSession, folder: str) -> None:
    """Recursively delete this training run's ``_temp_directory``, or a table inside it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"], SLICE_BYTES)
    )


def _iter_sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Iterate over texts, treating each block of a long text as its own text. The sample never affects scores."""
    return (
        block
        for texts in _iter_text_slices(batches)
        for block in iter_text_blocks(texts, SLICE_BYTES)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes, word_ids, _ in map(_hash_words, _iter_sample_blocks(batches)):
        yield pa.record_batch({"hash": hashes, "count": np.bincount(word_ids)})


def _sample_windows(
    batches: Iterator[pa.RecordBatch], word_keys: WordKeys, order: int, per_byte: float
) -> Iterator[pa.RecordBatch]:
    for texts in _iter_sample_blocks(batches):
        keys, windows, text_indices = word_keys.sorted_windows(texts, order)
        count = min(len(text_indices), math.ceil(per_byte * texts.nbytes))
        sample_idx = (
            (np.arange(count) + np.random.default_rng(texts.nbytes).random())
            * len(text_indices)
            / count
        ).astype(int)
        yield pa.record_batch(
            {
                "ngram": matrix_to_lists(
                    np.column_stack([keys[column[sample_idx]] for column in windows])
                )
            }
        )


def _bounds(sampled_ngrams: DataFrame, count: int, order: int) -> np.ndarray:
    """Return the lower bounds of ``count`` ranges that split ``sampled_ngrams`` evenly. The first bound is zero."""
    minimums = (
        sampled_ngrams.repartitionByRange(count, "ngram")
        .groupBy(spark_partition_id())
        .agg(F.min("ngram"))
        .collect()
    )
    return np.array([[PAD] * order, *sorted(ngram for _, ngram in minimums)[1:]])


def _partition_windows(
    batches: Iterator[pa.RecordBatch], word_keys: WordKeys, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct windows of each text slice with their counts, partitioned by range."""
    blocks = (
        block
        for texts in _iter_text_slices(batches)
        for block in word_keys.window_blocks(texts, bounds.shape[1])
    )
    for keys, windows, text_indices in blocks:
        run_starts = np.flatnonzero(run_start_mask(*windows))
        distinct, counts = [column[run_starts] for column in windows], np.diff(
            run_starts, append=len(text_indices)
        )
        sizes = np.diff(search_rows(keys, distinct, bounds), append=len(run_starts))
        packets = pack_rows(
            (keys[column] for column in distinct), [counts], sizes[sizes > 0]
        )
        yield pa.record_batch({"range": np.flatnonzero(sizes)} | packets)


def _merge_windows(
    batches: Iterator[pa.RecordBatch], order: int
) -> tuple[int, np.ndarray, Columns, np.ndarray]:
    """Return a range's id, its sorted distinct windows in ``rank_keys`` format, and their counts.

    Windows are sorted only once, unless so many duplicates arrive from different slices that they need interim merges.
    """

    def merge(packets: pa.Table) -> tuple[np.ndarray, Columns, np.ndarray]:
        keys, windows = rank_keys(unpack_keys(packets, order))
        sort_idx = argsort_rows(windows)
        windows = [column[sort_idx] for column in windows]
        run_starts = np.flatnonzero(run_start_mask(*windows))
        return (
            keys,
            [column[run_starts] for column in windows],
            _segment_sums(unpack_column(packets, order)[sort_idx], run_starts),
        )

    buffered, num_unmerged = [], 0
    for batch in batches:
        if num_unmerged > 2 * WINDOWS_AT_ONCE:
            keys, windows, counts = merge(pa.concat_tables(buffered))
            merged = pa.table(
                pack_rows(
                    (keys[column] for column in windows),
                    [counts],
                    np.array([len(counts)]),
                )
            )
            buffered = [merged.cast(buffered[0].schema)]
            num_unmerged = -len(counts)
        buffered.append(pa.table(batch.select(["size", "columns"])))
        num_unmerged += batch["size"].to_numpy().sum()
    return batch["range"][0].as_py(), *merge(pa.concat_tables(buffered))


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumulative_sum(values, dtype=np.int64, include_initial=True)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _count_range_ngrams(
    number: int,
    keys: np.ndarray,
    ngrams: Columns,
    counts: np.ndarray,
    discount: float,
    bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield a range's nodes by shard, longest first, then its summary. Counts are window counts summed by prefix.

    Each node carries count statistics (a ``tally``) for itself and for its context: total occurrences, occurrences not
    extended by a stored longer n-gram, and repeat occurrences of stored extensions. The longest n-grams need only the
    total. An edge's statistics are not known yet, so they are sent as a placeholder: a count of 0 and the edge's id.
    """
    order = len(ngrams)
    edges = []
    ngram_stats = [counts]
    for length in range(order, 0, -1):
        is_complete = ngrams[-1] != PAD
        is_edge = ngram_stats[0] == 0
        is_interior = (
            is_complete & ~is_edge & (counts > (discount if length > 1 else 0))
        )
        stored_idx = np.flatnonzero(is_interior | is_edge)
        if length == 1:
            yield _route_nodes_to_shards(
                keys, ngrams, stored_idx, [(ngram_stats, stored_idx)], bounds
            )
            break

        is_context_start = run_start_mask(*ngrams[:-1])
        starts = np.flatnonzero(is_context_start)
        contexts, totals = [column[starts] for column in ngrams[:-1]], _segment_sums(
            counts, starts
        )
        extension_counts = _segment_sums(counts * is_interior, starts)
        context_stats = np.stack(
            [
                totals,
                totals - extension_counts,
                extension_counts - _segment_sums(is_interior, starts),
            ]
        )
        for side, idx in enumerate(sorted({0, len(starts) - 1})):
            if contexts[-1][idx] != PAD:
                ngram = [keys[column[idx]] for column in contexts]
                edge_id = 2 * (number * order + length - 1) + side
                edges.append(
                    {
                        "number": edge_id,
                        "ngram": ngram,
                        "tally": context_stats[:, idx].tolist(),
                    }
                )
                context_stats[:, idx] = 0, edge_id, 0
        context_idx = (np.cumsum(is_context_start, dtype=np.int32) - 1)[stored_idx]
        yield _route_nodes_to_shards(
            keys,
            ngrams,
            stored_idx,
            [(ngram_stats, stored_idx), (context_stats, context_idx)],
            bounds,
        )
        ngrams, counts, ngram_stats = contexts, totals, context_stats

    is_token = (keys != BEGIN)[ngrams[0]]
    summary = {
        "wave": -1,
        "tokens": counts[is_token].sum(),
        "words": (is_interior & is_token).sum(),
        "edges": edges,
    }
    yield pa.RecordBatch.from_pylist([summary], pa.schema(_NODE_TYPES))


def _route_nodes_to_shards(
    keys: np.ndarray,
    ngrams: Columns,
    stored_idx: np.ndarray,
    stats: list[tuple[Columns, np.ndarray]],
    bounds: np.ndarray,
) -> pa.RecordBatch:
    """Reverse each n-gram in ``stored_idx`` and route it to every shard holding it or an n-gram with it as a suffix.

    ``stats`` pairs each table of counts with the row indices of the stored n-grams in that table.
    """
    reversed_ngrams = [column[stored_idx] for column in reversed(ngrams)]
    sort_idx = argsort_rows(reversed_ngrams)
    bounds = bounds[:, : len(ngrams)]
    reversed_ngrams = [column[sort_idx] for column in reversed_ngrams]
    starts = search_rows(keys, reversed_ngrams, bounds)
    sizes = (
        np.append(
            search_rows(keys, reversed_ngrams, bounds[1:], "right"), len(stored_idx)
        )
        - starts
    )
    routed_idx = concat_ranges(starts, sizes)
    shards = np.flatnonzero(sizes)
    routed_stats = ((table, rows[sort_idx[routed_idx]]) for table, rows in stats)
    values = (column[rows] for table, rows in routed_stats for column in table)
    fields = {
        "wave": shards % NUM_WAVES,
        "shard": shards,
        "length": np.full(len(shards), len(ngrams)),
    }
    fields |= pack_rows(
        (keys[column[routed_idx]] for column in reversed_ngrams), values, sizes[shards]
    )
    return pa.record_batch(
        {
            name: fields.get(name, pa.nulls(len(shards), dtype))
            for name, dtype in _NODE_TYPES.items()
        }
    )


def _merge_edge_counts(edges: Sequence, discount: float) -> np.ndarray:
    """Merge edge statistics across ranges into a table indexed by edge id. A range has at most two edges per length."""
    merged = defaultdict(lambda: np.zeros(3, np.int64))
    for _, ngram, stats in edges:
        merged[tuple(ngram)] += stats
    # No single range knows whether an edge survives pruning, so subtract it from its context's residual count here.
    for ngram, (count, _, _) in merged.items():
        if len(ngram) > 1 and count > discount:
            merged[ngram[:-1]] += 0, -count, count - 1
    table = np.zeros((3, max((edge.number for edge in edges), default=0) + 1), np.int64)
    for edge_id, ngram, _ in edges:
        table[:, edge_id] = merged[tuple(ngram)]
    return table


@dataclass(frozen=True)
class _TrieSmoother:
    """Builds a shard's trie from its nodes, the ``unseen`` word probability and the ``_merge_edge_counts`` table."""

    order: int
    discount: float
    unseen: float
    edges: np.ndarray

    def write_shard(self, packets: pa.Table, path: str) -> pa.RecordBatch:
        """Write the shard and return its id and path."""
        levels = [
            packets.filter(pc.equal(packets["length"], length))
            for length in range(1, self.order + 1)
        ]
        vocabulary, ranks = rank_keys(
            chain(
                *(unpack_keys(level, length) for length, level in enumerate(levels, 1))
            )
        )
        write_trie(path, vocabulary, self._interpolate(levels, vocabulary, ranks))
        return pa.record_batch({"shard": [packets["shard"][0].as_py()], "path": [path]})

    def _interpolate(
        self, levels: list[pa.Table], vocabulary: np.ndarray, ranks: list[np.ndarray]
    ) -> Iterator[TrieLevel]:
        """Interpolate each n-gram with its suffix, level by level. ``ranks`` lists all levels' key columns in order.

        A node's probability includes a correction (Heafield et al. 2012) that pre-applies the back-off weights the next
        token may need and cancels those applied unnecessarily for this token. No lookup therefore needs a second shard.
        """
        node_keys = []
        probabilities = np.zeros(1, np.float32)
        corrections = np.ones(1, np.float32)
        for length, packets in enumerate(levels, 1):
            counts, backoffs = self._tally(
                packets, length, is_context=length < self.order
            )
            if length == 1:
                discounted_probs = np.where(
                    (vocabulary == BEGIN)[ranks[0]],
                    1,
                    self.unseen * (1 + counts / PSEUDO_COUNT),
                )
                context_backoffs = np.ones(len(counts), np.float32)
            else:
                totals, context_backoffs = self._tally(
                    packets, length + (3 if length < self.order else 1), is_context=True
                )
                discounted_probs = np.divide(
                    counts - self.discount, totals, dtype=np.float32
                )

            # Deduplicate and prune: every range that overlaps an edge emits it, regardless of its count.
            nodes = argsort_rows(ranks[:length])
            words = [ranks.pop(0)[nodes] for _ in range(length)]
            keep_mask = run_start_mask(*words) & (discounted_probs > 0)[nodes]
            nodes, words = nodes[keep_mask], [column[keep_mask] for column in words]
            suffix_idx = np.zeros(len(nodes), np.int64)
            for level_keys, column in zip(node_keys, words):
                suffix_idx = np.searchsorted(
                    level_keys, suffix_idx * len(vocabulary) + column
                )
            if length < self.order:
                node_keys.append(suffix_idx * len(vocabulary) + words[-1])

            probabilities = (
                discounted_probs[nodes].astype(np.float32)
                + context_backoffs[nodes] * probabilities[suffix_idx]
            )
            corrections = (backoffs / context_backoffs)[nodes] * corrections[suffix_idx]
            word_counts = counts[nodes] if length == 1 else None
            yield TrieLevel(
                suffix_idx,
                words[-1],
                np.log10(probabilities * corrections),
                word_counts,
            )

    def _tally(
        self, packets: pa.Table, column_idx: int, is_context: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return counts and back-off weights from the packed statistics that start at ``column_idx``."""
        counts = unpack_column(packets, column_idx)
        if not is_context:
            return counts, np.ones(len(counts), np.float32)
        residuals = unpack_column(packets, column_idx + 1)
        repeats = unpack_column(packets, column_idx + 2)
        edge_rows = np.flatnonzero(counts == 0)
        counts[edge_rows], residuals[edge_rows], repeats[edge_rows] = self.edges[
            :, residuals[edge_rows]
        ]
        discount_mass = np.multiply(
            counts - residuals - repeats, self.discount, dtype=np.float32
        )
        return counts, np.divide(
            np.add(discount_mass, residuals, dtype=np.float32), counts, dtype=np.float32
        )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 90% of the ids and return every document's trigram and unigram log10 probability."""
    documents = ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_language_model(
        documents.filter(~held_out), new_work_dir(spark, "language-model")
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
