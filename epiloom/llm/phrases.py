"""Collocation mining: find phrases whose parts mostly co-occur, using the stripes pattern (Lin and Dyer 2010).

Texts are lowercased (A-Z only), split into *segments* at ``.,;:!?`` and line breaks, and tokenized into words at spaces
and tabs. A phrase never crosses a segment boundary. All counts are per language.

The *stripe* of a prefix maps each following word to its count. Each task builds partial stripes from its own texts,
which are shuffled by prefix and summed per word. A merged stripe gives the prefix's frequent extensions, its own
frequency (the sum of the counts), and the frequency of its top extension (the maximum), used to test for subsumption.

A phrase cannot be more frequent than any of its subphrases. Stripes are therefore counted in one pass per prefix
length, and candidates ruled out by the previous pass are pruned before the shuffle. Pruning affects cost, never counts.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    map_from_entries,
    nullif,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from epiloom.llm.text import run_start_mask, iter_batch_slices
from epiloom.primitives.arrays import split_into_lists
from epiloom.primitives.skew import add_running_totals, salted_join
from epiloom.runtime import (
    materialise,
    short_lived_shuffles,
    ensure_parallelism,
    get_target_parallelism,
)
from epiloom.sources.storage import work_table

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

ASCII_UPPERCASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# After normalization, line feeds delimit segments and spaces delimit words.
NORMALIZATION_TABLE = bytes.maketrans(
    ASCII_UPPERCASE + SEGMENT_DELIMITERS + b"\t",
    ASCII_UPPERCASE.lower() + b"\n" * len(SEGMENT_DELIMITERS) + b" ",
)
WORD_REMAINDER_PATTERN = re.compile(rb"[^ \n]*+")

# Bytes of text a task processes at once. Memory usage is about 20 times this size.
BLOCK_BYTES = 6 << 20
# To limit skew, stripes are salted into bands, each with at most 1 / BANDS_PER_TASK of an average task's occurrences.
BANDS_PER_TASK = 4
MAX_BANDS = 1 << 20
# The Bloom filter uses one 64-bit cell per four phrases, capped at 32 MB. Past the cap, its false positive rate rises.
PHRASES_PER_CELL = 4
MAX_FILTER_CELLS = 1 << 22
# The upper 32 bits of a phrase hash select a cell; the 6-bit fields at these offsets select three bits within it.
PROBE_SHIFTS = (0, 6, 12)
HASH_SEED = 42
HASH_ROTATION = 13


def mine_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_percent: int = 80,
    **stripe_options: int,
) -> DataFrame:
    """Find collocations of 2 to ``max_words`` words in ``text`` per ``lang``: ``(lang, phrase, a, l, r, n, score)``.

    ``a`` is the phrase frequency (at least ``min_count``) and ``n`` is the language's total word count. ``score`` is
    the minimum Dice coefficient ``2a / (l + r)``, in integer millionths, over all two-way splits of the phrase, where
    ``l`` and ``r`` are the frequencies of the two parts. Ties go to the first split. A phrase is dropped as subsumed if
    a longer phrase containing it reaches both ``min_count`` and ``subsumed_percent`` of its frequency.

    Null text is treated as empty and a null language as ``und``. Duplicate rows and overlapping occurrences are all
    counted. Other columns are ignored. The result is empty if no phrase is frequent. ``stripe_options`` are forwarded
    to ``count_stripes``.
    """
    stripes = count_stripes(documents, min_count, max_words, **stripe_options)
    prefix_stats = materialise(
        stripes.groupBy("lang", "prefix").agg(
            F.sum("total").alias("total"), F.max("strongest").alias("strongest")
        )
    )
    candidates = extract_frequent_phrases(
        stripes.filter(col("prefix") != "")
    ).withColumn("words", split("phrase", " "))

    # Checking one-word extensions is enough: any longer containing phrase implies one that is at least as frequent.
    right_extensions = prefix_stats.select(
        "lang", col("prefix").alias("phrase"), "strongest"
    )
    left_extensions = candidates.select(
        "lang",
        _subphrase("words", 1, max_words).alias("phrase"),
        col("a").alias("strongest"),
    )
    max_extension_counts = (
        right_extensions.unionByName(left_extensions)
        .groupBy("lang", "phrase")
        .agg(F.max("strongest").alias("strongest"))
    )
    is_subsumed = _to_decimal("strongest") * 100 >= _to_decimal("a") * subsumed_percent
    splits = materialise(
        candidates.join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
        .withColumns(
            {
                "head": _subphrase("words", 0, col("cut")),
                "tail": _subphrase("words", col("cut"), max_words),
            }
        )
        .drop("words")
    )
    for part_col, frequency_col in (("head", "l"), ("tail", "r")):
        part_counts = prefix_stats.select(
            "lang", col("prefix").alias(part_col), col("total").alias(frequency_col)
        )
        splits = materialise(
            salted_join(splits, part_counts, ["lang", part_col], ["phrase"])
        )

    score = dice_score("a", "l", "r").alias("score")
    scored = materialise(
        splits.groupBy("lang", "phrase", "a").agg(
            F.min(struct(score, "cut", "l", "r")).alias("weakest")
        )
    )
    language_totals = prefix_stats.filter(col("prefix") == "").select(
        "lang", col("total").alias("n")
    )
    return salted_join(scored, language_totals, ["lang"], ["phrase"]).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def dice_score(joint_col: str, left_col: str, right_col: str) -> Column:
    """Compute the Dice coefficient in millionths, rounded down. Decimals avoid overflow and floating-point error."""
    return call_function(
        "div",
        _to_decimal(joint_col) * (2 * SCORE_SCALE),
        _to_decimal(left_col) + _to_decimal(right_col),
    )


def get_top_phrases(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language with a 1-based ``rank``: by score, frequency, then UTF-8 order."""
    order_by = [desc("score"), desc("a"), "phrase"]
    ranked = add_running_totals(
        phrases.withColumn("phrases", lit(1)), ["lang"], order_by, ["phrases"]
    )
    return ranked.select(*phrases.columns, col("phrases_so_far").alias("rank")).filter(
        col("rank") <= top_n
    )


def _to_decimal(count_col: str) -> Column:
    return col(count_col).cast("decimal(19, 0)")


def _subphrase(words_col: str, offset: Column | int, length: Column | int) -> Column:
    return array_join(F.slice(words_col, offset + 1, length), " ")


def count_stripes(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    block_bytes: int = BLOCK_BYTES,
    max_filter_cells: int = MAX_FILTER_CELLS,
) -> DataFrame:
    """Return merged stripes for all frequent prefixes shorter than ``max_words`` words, including the empty prefix.

    Each row is one ``band`` (salt bucket) of the stripe for a ``lang`` and ``prefix``. ``extensions`` maps each next
    word that reaches ``min_count`` to its count, and ``strongest`` is the maximum of those counts. ``total`` sums the
    whole band, including the empty-string placeholder for segment ends and pruned words. Some infrequent prefixes may
    also appear.

    Hot prefixes are salted by next word into multiple bands, so no single task receives the whole stripe. Long texts
    are processed in overlapping blocks. Neither ``block_bytes`` nor ``max_filter_cells`` affects the counts.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    spark = documents.sparkSession
    texts = documents.select(
        make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE))).alias("lang"),
        make_valid_utf8(coalesce("text", lit(""))).cast("binary").alias("text"),
    )
    num_bands = min(BANDS_PER_TASK * get_target_parallelism(spark), MAX_BANDS)
    stripes_by_length = []
    sieve = _Sieve.for_empty_prefix(num_bands)
    for length in range(max_words):
        if stripes_by_length:
            sieve = _Sieve.of(
                extract_frequent_phrases(stripes_by_length[-1]),
                num_bands,
                max_filter_cells,
            )
        sieve_broadcast = spark.sparkContext.broadcast(sieve)
        count_partition = partial(
            _count_partition_stripes,
            length=length,
            sieve=sieve_broadcast,
            block_bytes=block_bytes,
        )
        partial_stripes = texts.mapInArrow(
            count_partition,
            "lang string, prefix string, band int, words string, counts array<int>",
        )
        with short_lived_shuffles(spark):
            stripes_by_length.append(
                work_table(_merge_stripes(partial_stripes, min_count))
            )
        sieve_broadcast.unpersist()
    return reduce(DataFrame.unionByName, stripes_by_length)


def extract_frequent_phrases(stripes: DataFrame) -> DataFrame:
    """Explode stripes into one row per frequent phrase with its frequency: ``(lang, phrase, a)``."""
    entries = stripes.select("lang", "prefix", explode("extensions").alias("word", "a"))
    return entries.select(
        "lang", concat_ws(" ", nullif("prefix", lit("")), "word").alias("phrase"), "a"
    )


def _merge_stripes(stripes: DataFrame, min_count: int) -> DataFrame:
    """Sum partial stripes per word. Stripes are shuffled as whole rows and exploded only after the shuffle."""
    key_cols = ["lang", "prefix", "band"]
    count = col("count")
    is_extension = (count >= min_count) & (col("word") != "")
    return (
        stripes.repartition(get_target_parallelism(stripes.sparkSession), *key_cols)
        .select(
            *key_cols, inline(arrays_zip(split("words", " ").alias("word"), "counts"))
        )
        .groupBy(*key_cols, "word")
        .agg(F.sum("counts").alias("count"))
        .groupBy(*key_cols)
        .agg(
            F.sum(count).alias("total"),
            F.max(when(is_extension, count)).alias("strongest"),
            map_from_entries(
                collect_list(when(is_extension, struct("word", count)))
            ).alias("extensions"),
        )
    )


@dataclass(frozen=True)
class _Sieve:
    """Bounded-size summary of the frequent phrases of one length, broadcast to tasks for pruning and salting.

    ``cells`` is a Bloom filter of the phrases. ``hot`` holds the hashes of phrases whose stripes span multiple bands,
    and ``bands`` holds their band counts, followed by the default for all other phrases.
    """

    cells: np.ndarray
    hot: np.ndarray
    bands: np.ndarray

    @classmethod
    def for_empty_prefix(cls, num_bands: int) -> "_Sieve":
        """Build a filter that prunes nothing and uses all bands, since every word follows the empty prefix."""
        return cls(
            ~np.zeros(1, np.uint64),
            np.empty(0, np.uint64),
            np.array([num_bands], np.uint64),
        )

    @classmethod
    def of(
        cls, frequent_phrases: DataFrame, num_bands: int, max_cells: int
    ) -> "_Sieve":
        """Build the filter and allocate bands to phrases in proportion to their frequency, rounded up.

        Fewer than ``num_bands`` phrases can therefore get more than one band.
        """

        def combine_hash(acc: Column, word: Column) -> Column:
            rotated = shiftleft(acc, HASH_ROTATION).bitwiseOR(
                shiftrightunsigned(acc, 64 - HASH_ROTATION)
            )
            return rotated.bitwiseXOR(xxhash64(word))

        hashed = frequent_phrases.select(
            aggregate(split("phrase", " "), xxhash64("lang"), combine_hash).alias(
                "hash"
            ),
            "a",
        )
        num_phrases, total_occurrences = hashed.agg(
            F.count("*"), coalesce(F.sum("a"), lit(1))
        ).first()
        cells = np.zeros(min(num_phrases // PHRASES_PER_CELL + 1, max_cells), np.uint64)
        probe_mask = expr(
            " | ".join(
                f"shiftleft(1L, int((hash >>> {shift}) & 63))" for shift in PROBE_SHIFTS
            )
        )
        cell_masks = (
            hashed.groupBy(shiftrightunsigned("hash", 32) % len(cells))
            .agg(bit_or(probe_mask))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy().view(np.uint64)

        band_counts = hashed.select(
            "hash", ceil(col("a") / total_occurrences * num_bands).alias("bands")
        )
        hot_hashes, hot_band_counts = (
            column.to_numpy().view(np.uint64)
            for column in band_counts.filter(col("bands") > 1).toArrow()
        )
        return cls(cells, hot_hashes, np.append(hot_band_counts, np.uint64(1)))

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        """Test phrase hashes against the Bloom filter. False positives are possible, but false negatives are not."""
        probe_masks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (hashes >> shift & 63) for shift in PROBE_SHIFTS),
        )
        return (
            self.cells.take((hashes >> 32).astype(np.uint32) % len(self.cells))
            & probe_masks
            == probe_masks
        )

    def bands_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of bands in each phrase's stripe."""
        return self.bands[
            pc.index_in(hashes, pa.array(self.hot)).fill_null(-1).to_numpy()
        ]


class _TokenBlock(NamedTuple):
    """A block of tokens as parallel arrays of ``vocabulary`` indices, text indices and segment IDs (``pieces``).

    Only the first ``own`` tokens belong to the block. The rest are lookahead to complete phrases that start in it.
    """

    vocabulary: pa.Array
    words: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray
    own: int


def _count_partition_stripes(
    batches: Iterator[pa.RecordBatch], length: int, sieve: Broadcast, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], block_bytes):
            languages = batch["lang"][row_slice].dictionary_encode()
            for tokens in _iter_token_blocks(
                batch["text"][row_slice], length, block_bytes
            ):
                yield _count_block_stripes(tokens, languages, length, sieve.value)


def _iter_token_blocks(
    texts: pa.Array, overlap: int, block_bytes: int
) -> Iterator[_TokenBlock]:
    """Tokenize texts into word-aligned blocks, each with up to ``overlap`` lookahead words from its last segment."""
    normalized = b"\n".join(texts.to_numpy(zero_copy_only=False)).translate(
        NORMALIZATION_TABLE
    )
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    lookahead_pattern = re.compile(rb"(?: ++[^ \n]++){0,%d}" % overlap)
    end = 0
    while end < len(normalized):
        start = end
        end = WORD_REMAINDER_PATTERN.match(normalized, end + block_bytes).end()
        block = np.frombuffer(normalized, np.uint8)[
            start : lookahead_pattern.match(normalized, end).end()
        ]
        is_segment_break = block == ord("\n")
        in_word = ~is_segment_break & (block != ord(" "))
        word_starts, word_ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T.copy()
        )
        offsets = np.append(0, np.cumsum(word_ends - word_starts)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block[in_word])]
        words = pa.Array.from_buffers(
            pa.string(), len(word_starts), buffers
        ).dictionary_encode()
        yield _TokenBlock(
            words.dictionary,
            words.indices.to_numpy(),
            _cumulative_marker_counts(word_starts, text_ends - start),
            _cumulative_marker_counts(word_starts, np.flatnonzero(is_segment_break)),
            int(np.searchsorted(word_starts, end - start)),
        )


def _cumulative_marker_counts(positions: np.ndarray, markers: np.ndarray) -> np.ndarray:
    """Count the markers at or before each ascending position. Optimized for many positions and few markers."""
    return np.cumsum(
        np.bincount(np.searchsorted(positions, markers), minlength=len(positions) + 1)[
            :-1
        ],
        dtype=np.int32,
    )


def _count_block_stripes(
    tokens: _TokenBlock, languages: pa.DictionaryArray, length: int, sieve: _Sieve
) -> pa.RecordBatch:
    """Build a block's stripes for ``length``-word prefixes, serialized as space-joined words and a list of counts."""
    vocabulary = pa.concat_arrays([tokens.vocabulary, pa.array([""])])
    num_tokens = len(tokens.words)
    empty_word_id = len(vocabulary) - 1
    word_hashes = _xxhash64_strings(vocabulary)
    word_ids = np.append(tokens.words, np.full(length + 1, empty_word_id, np.int32))
    segment_ids = np.append(tokens.pieces, np.full(length + 1, -1, np.int32))
    language_ids = languages.indices.to_numpy()[tokens.texts]

    hashes = _xxhash64_strings(languages.dictionary)[language_ids]
    for offset in range(length):
        hashes = (
            hashes << HASH_ROTATION | hashes >> (64 - HASH_ROTATION)
        ) ^ word_hashes[word_ids[offset : offset + num_tokens]]
    last_offset = max(length - 1, 0)
    is_prefix = np.append(
        sieve.may_be_frequent(hashes)
        & (
            segment_ids[:num_tokens]
            == segment_ids[last_offset : last_offset + num_tokens]
        ),
        length == 0,
    )
    prefix_starts = np.flatnonzero(is_prefix[: tokens.own])
    # Apriori pruning: an extended phrase can be frequent only if its suffix without the first word is also frequent.
    is_extendable = is_prefix[prefix_starts + 1] & (
        segment_ids[prefix_starts + length] == segment_ids[prefix_starts]
    )
    next_word_ids = np.where(
        is_extendable, word_ids[prefix_starts + length], empty_word_id
    )

    # Derive prefix IDs from words rather than hashes, so a hash collision cannot merge two prefixes.
    prefix_ids = language_ids[prefix_starts].astype(np.int64)
    for offset in range(length):
        composite_keys = pa.array(
            prefix_ids * len(vocabulary) + word_ids[prefix_starts + offset]
        )
        prefix_ids = (
            composite_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    start_by_prefix = np.zeros(prefix_ids.max(initial=-1) + 1, np.int64)
    start_by_prefix[prefix_ids] = prefix_starts

    pair_keys, counts = np.unique(
        prefix_ids * len(vocabulary) + next_word_ids, return_counts=True
    )
    prefix_ids, next_word_ids = np.divmod(pair_keys, len(vocabulary))
    band_ids = (
        word_hashes[next_word_ids] % sieve.bands_of(hashes[start_by_prefix])[prefix_ids]
    ).astype(np.int32)
    sort_order = np.argsort(prefix_ids * MAX_BANDS + band_ids, kind="stable")
    band_ids = band_ids[sort_order]
    group_starts = np.flatnonzero(run_start_mask(prefix_ids, band_ids))
    group_sizes = np.diff(group_starts, append=len(pair_keys))
    prefix_positions = start_by_prefix[prefix_ids[group_starts]]

    def join_words(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pc.binary_join(split_into_lists(vocabulary.take(ids), lengths), " ")

    stripes = {
        "lang": languages.dictionary.take(language_ids[prefix_positions]),
        "prefix": join_words(
            word_ids[prefix_positions[:, None] + np.arange(length)].ravel(),
            np.full(len(group_starts), length),
        ),
        "band": band_ids[group_starts],
        "words": join_words(next_word_ids[sort_order], group_sizes),
        "counts": split_into_lists(
            pa.array(counts[sort_order].astype(np.int32)), group_sizes
        ),
    }
    return pa.record_batch(stripes)


def _xxhash64_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string, matching Spark's ``xxhash64``."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_strings, repeat(HASH_SEED)),
        np.uint64,
        len(strings),
    )


def collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return each language's top-scoring phrases of two to four words with at least 30 occurrences, ranked from 1."""
    documents = ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ranked = get_top_phrases(
        mine_phrases(documents, min_count=30, max_words=4, subsumed_percent=80),
        per_language,
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
frequencies AS (
    SELECT lang, words[first:first + width - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM pieces), range(1, 5) AS widths(width)
    WHERE first + width - 1 <= len(words)
    GROUP BY ALL),
candidates AS (SELECT lang, words, f AS a FROM frequencies WHERE len(words) > 1 AND f >= 30),
inner_parts AS (
    SELECT lang, words[first:last] AS words, max(a) AS strongest
    FROM candidates, range(1, 4) AS firsts(first), range(2, 5) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
    GROUP BY ALL),
cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS k
    FROM candidates LEFT JOIN inner_parts USING (lang, words)
    WHERE 100 * coalesce(strongest, 0) < 80 * a),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN frequencies head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequencies tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
