"""Exact deduplication with content-defined chunking, and near-duplicate detection with SimHash."""

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from epiloom.llm.text import (
    SLICE_BYTES,
    WHITESPACE,
    is_oversized_text,
    map_texts,
    concat_ranges,
    split_words,
    iter_text_blocks,
)
from epiloom.primitives.arrays import split_into_lists
from epiloom.primitives.components import connected_components, find_component_labels
from epiloom.primitives.skew import salted_join
from epiloom.runtime import get_shared_dir, ensure_parallelism, get_target_parallelism

# A chunk ends where each of the last eight bytes maps to zero in the lookup table for its offset (1 position in 256).
CHUNK_BOUNDARY_WINDOW = 8
MAX_BROADCAST_BYTES = 32 << 20
# Maximum number of 64-bit cells in the Bloom filter of removal candidates (16 MB including the cell indices).
FILTER_CELLS = 1 << 20

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 17
# Number of tile rows compared at once, sized so that the XOR results fit in the CPU cache.
COMPARISON_BLOCK_ROWS = 32


def build_chunk_manifests(
    documents: DataFrame,
    min_bytes: int = 512,
    max_bytes: int = 4096,
    hash_bits: int = 64,
) -> DataFrame:
    """Build a manifest (an ordered list of chunk IDs) for each text, with whitespace removed.

    Returns ``(doc_id, text_hash, code_points, text_sha256, repeats, recipe)``, where ``recipe`` is the manifest and
    ``repeats`` counts the rows with that ID and text. Two manifests are equal if and only if the texts are equal
    ignoring whitespace. An empty text has an empty manifest.

    A chunk ID consists of the chunk's hash and a variant number. Distinct chunks are compared byte by byte and hash
    collisions get different variants, so ``hash_bits`` affects only performance. That comparison is the only step
    that shuffles text, and duplicate chunks are combined map-side first.
    """
    get_shared_dir(documents.sparkSession)
    text = coalesce("text", lit(""))
    stripped_text = reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)
    # Latin-1 decodes each byte to one character, so the regex splits on bytes regardless of the script.
    latin1_text = decode(col("squeezed"), "ISO-8859-1")
    chunk_array = regexp_extract_all(
        latin1_text, lit(_build_chunk_pattern(min_bytes, max_bytes)), 0
    )
    key_columns = ["doc_id", "text_hash", "code_points", "text_sha256"]
    chunks = (
        documents.select(
            "doc_id",
            xxhash64(text).alias("text_hash"),
            length(text).alias("code_points"),
            stripped_text.cast("binary").alias("squeezed"),
        )
        .withColumn("text_sha256", sha2("squeezed", 256))
        .select(*key_columns, posexplode_outer(chunk_array).alias("place", "chunk"))
        .withColumn("hash", shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits))
    )

    variants = (
        chunks.select("hash", "chunk")
        .groupBy("hash")
        .agg(collect_set("chunk").alias("distinct_chunks"))
        .filter(size("distinct_chunks") > 1)
        .select(
            "hash", posexplode(sort_array("distinct_chunks")).alias("variant", "chunk")
        )
        .checkpoint()
    )
    if variants.count() * 2 * max_bytes <= MAX_BROADCAST_BYTES:
        resolved_chunks = chunks.join(broadcast(variants), ["hash", "chunk"], "left")
    else:
        resolved_chunks = salted_join(
            chunks, variants, ["hash", "chunk"], ["doc_id", "place"], "left"
        )

    entry = struct(
        "place",
        struct("hash", coalesce("variant", lit(0)).alias("variant")).alias(
            "identifier"
        ),
    )
    return resolved_chunks.groupBy(*key_columns).agg(
        count_if(coalesce("place", lit(0)) == 0).alias("repeats"),
        sort_array(collect_set(when(col("place").isNotNull(), entry)))[
            "identifier"
        ].alias("recipe"),
    )


def _build_chunk_pattern(min_bytes: int, max_bytes: int) -> str:
    """Build a regex that matches a chunk: up to the first boundary after ``min_bytes``, capped at ``max_bytes``."""
    if not CHUNK_BOUNDARY_WINDOW <= min_bytes <= max_bytes:
        raise ValueError(
            f"Chunk sizes must satisfy {CHUNK_BOUNDARY_WINDOW} <= min_bytes <= max_bytes"
        )
    boundary = ""
    for offset in range(CHUNK_BOUNDARY_WINDOW):
        # Pick one byte value from each adjacent pair, so the character class matches half of any alphabet.
        digest = hashlib.shake_128(bytes([offset])).digest(128)
        boundary += (
            "["
            + "".join(
                f"\\x{2 * pair + byte % 2:02x}" for pair, byte in enumerate(digest)
            )
            + "]"
        )
    return f"(?s).{{{min_bytes - CHUNK_BOUNDARY_WINDOW},{max_bytes - CHUNK_BOUNDARY_WINDOW}}}?{boundary}|.{{1,{max_bytes}}}"


def find_exact_duplicates(documents: DataFrame, **chunk_options: int) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and select the canonical row of each group.

    Returns one row per input row: ``(doc_id, keep_id, group_size, kept, text_sha256, text_hash)``. The row with the
    most code points is kept, with ties broken by smallest ID (nulls last). Null and blank texts form one group. If
    the canonical row occurs more than once, only one occurrence is marked ``kept``. Empty input returns no rows, and
    other columns are not read. ``chunk_options`` is passed to ``build_chunk_manifests`` and never affects the result.
    """
    manifests = build_chunk_manifests(documents, **chunk_options).checkpoint()
    sort_key = struct(-col("code_points"), isnull("doc_id"), "doc_id", "text_hash")
    groups = manifests.groupBy("recipe").agg(
        F.min(sort_key).alias("best"), F.sum("repeats").alias("group_size")
    )
    is_best = col("doc_id").eqNullSafe(col("best.doc_id")) & (
        col("text_hash") == col("best.text_hash")
    )
    return (
        salted_join(manifests, groups, ["recipe"], ["doc_id", "text_hash"])
        .withColumns({"keep_id": col("best.doc_id"), "is_best": is_best})
        # Restore repeated rows with a two-stage explode, to avoid building one huge array.
        .withColumn("first", explode(sequence(lit(1), "repeats", lit(100_000))))
        .withColumn(
            "repeat",
            explode(sequence("first", least("repeats", col("first") + 99_999))),
        )
        .withColumn("kept", col("is_best") & (col("repeat") == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash")
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all columns."""
    return apply_dedup_decisions(documents, find_exact_duplicates(documents))


def apply_dedup_decisions(
    documents: DataFrame, decisions: DataFrame, filter_cells: int = FILTER_CELLS
) -> DataFrame:
    """Return one row per kept ID and text, given ``decisions (doc_id, text_hash, kept)`` for all rows.

    Keys that ``decisions`` shows to be dropped or repeated are added to a single-hash Bloom filter of at most
    ``filter_cells`` cells. Rows that miss the filter are kept without a shuffle; only matches are shuffled for an
    exact check. A saturated filter therefore shuffles more texts (each at most once) but never affects the result.
    """
    get_shared_dir(documents.sparkSession)
    candidate_keys = (
        decisions.groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("repeats"))
        .filter(~col("kept") | (col("repeats") > 1))
        .checkpoint()
    )
    cell_index = shiftrightunsigned(xxhash64("key"), 6) % filter_cells
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bloom_filter = candidate_keys.groupBy(cell_index.alias("cell")).agg(
        bit_or(bit_mask).alias("bits")
    )

    key = struct("doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash"))
    keyed_rows = documents.select(key.alias("key"), struct("*").alias("row"))
    matches_filter = (cell_index == col("cell")) & (
        col("bits").bitwiseAND(bit_mask) != 0
    )
    passthrough_rows = keyed_rows.join(
        broadcast(bloom_filter), matches_filter, "left_anti"
    )
    verified_rows = (
        keyed_rows.join(broadcast(bloom_filter), matches_filter, "left_semi")
        .dropDuplicates(["key"])
        .join(candidate_keys.filter(~col("kept")), "key", "left_anti")
    )
    return passthrough_rows.unionByName(verified_rows).select("row.*")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text (Charikar 2002) as a signed long.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles, counting duplicates. Shingles
    are word n-grams with A-Z lowercased. A text with fewer than ``shingle_words`` words is a single shingle, and one
    with no words has fingerprint 0. Long texts are processed in word-aligned blocks to keep memory overhead low.
    """
    return map_texts(
        text, partial(_compute_simhashes, shingle_words=shingle_words), "long"
    )


def _compute_simhashes(
    texts: pa.Array, shingle_words: int, block_bytes: int = SLICE_BYTES
) -> pa.Array:
    if is_oversized_text(texts, block_bytes):
        blocks = _iter_overlapping_word_blocks(texts, shingle_words, block_bytes)
        net_votes = sum(
            _count_bit_votes(words, np.zeros(len(words), np.int64), 1, shingle_words)
            for words in blocks
        )
    else:
        net_votes = _count_bit_votes(
            *split_words(pc.ascii_lower(texts)), len(texts), shingle_words
        )
    return pa.array(
        np.packbits(net_votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _iter_overlapping_word_blocks(
    texts: pa.Array, shingle_words: int, block_bytes: int
) -> Iterator[pa.Array]:
    """Yield the words of one long text in blocks that overlap so that each shingle falls in exactly one block."""
    words = pa.array([], texts.type)
    has_shingle = False
    for block in iter_text_blocks(texts, block_bytes):
        words = pa.concat_arrays([words, split_words(pc.ascii_lower(block))[0]])
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            has_shingle = True
    if not has_shingle:
        yield words


def _count_bit_votes(
    words: pa.Array, word_text_ids: np.ndarray, text_count: int, shingle_words: int
) -> np.ndarray:
    """Return, for each text and bit, the number of shingle hashes with the bit set minus the number without."""
    word_counts = np.bincount(word_text_ids, minlength=text_count)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_starts = concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = np.zeros((text_count, 8, 8))
    for offset in range(0, len(shingle_starts), SHINGLE_BATCH_SIZE):
        starts = shingle_starts[offset : offset + SHINGLE_BATCH_SIZE]
        text_ids = word_text_ids[starts]
        ngrams = split_into_lists(
            words.take(concat_ranges(starts, widths[text_ids])), widths[text_ids]
        )
        shingles = (
            pc.binary_join(ngrams, pa.scalar(" ", words.type))
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            "<u8",
            len(shingles),
        )
        bin_offsets = (text_ids - text_ids[0]) * 256
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=bin_offsets[-1] + 256
            ).reshape(-1, 256)
            votes[text_ids[0] : text_ids[-1] + 1, byte_index] += (
                histogram @ byte_to_bits
            )
    return 2 * votes.reshape(-1, 64) - shingle_counts[:, None]


def build_similarity_edges(
    fingerprints: DataFrame,
    radius: int = 2,
    tile_size: int = 2048,
    group_size: int = 32_768,
) -> DataFrame:
    """Build edges ``(src, dst)`` connecting distinct ``fingerprint`` values within Hamming distance ``radius``.

    A tile holds up to roughly ``tile_size`` fingerprints with the same popcount. Two tiles are compared exhaustively
    using XOR and bit count, unless their popcounts differ by more than the radius. Each tile pair emits a spanning
    forest of its matches rather than every match.

    To avoid quadratic cost, inputs with more than ``group_size`` rows are first bucketed into groups of about that
    size, once for each of ``radius + 1`` disjoint bit bands. Fingerprints within the radius agree on at least one
    band, so no match is missed. A skewed bucket just has more tiles, whose pairs are distributed across tasks.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must lie in 0 to 63")
    spark = fingerprints.sparkSession
    fingerprint = col("fingerprint")
    get_shared_dir(spark)
    band_width = 64 // (radius + 1)
    bucket_bits = min(
        band_width, math.ceil(math.log2(max(1.0, fingerprints.count() / group_size)))
    )
    band_buckets = [
        shiftrightunsigned(fingerprint, band * band_width).bitwiseAND(
            (1 << bucket_bits) - 1
        )
        for band in range(radius + 1 if bucket_bits else 1)
    ]
    blocking_keys = ["field", "group", "population"]
    bucketed = fingerprints.select(
        fingerprint,
        bit_count(fingerprint).alias("population"),
        posexplode(array(*band_buckets)).alias("field", "group"),
    )
    tile_counts = (
        bucketed.groupBy(*blocking_keys)
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .checkpoint()
    )
    tiles = (
        salted_join(bucketed, tile_counts, blocking_keys, ["fingerprint"])
        .groupBy(
            *blocking_keys, pmod(xxhash64(fingerprint), col("tiles")).alias("tile")
        )
        .agg(collect_list(fingerprint).alias("members"))
        .checkpoint()
    )

    candidate_popcounts = sequence(
        col("own_population"), col("own_population") + radius
    )
    tile_pairs = (
        tiles.withColumnsRenamed(
            {
                "population": "own_population",
                "tile": "own_tile",
                "members": "own_members",
            }
        )
        .withColumn("population", explode(candidate_popcounts))
        .join(tile_counts, blocking_keys)
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(
            (col("population") > col("own_population"))
            | (col("tile") >= col("own_tile"))
        )
        .repartition(get_target_parallelism(spark), *blocking_keys, "tile")
        .join(tiles, [*blocking_keys, "tile"])
    )
    return tile_pairs.select("own_members", "members").mapInArrow(
        partial(_compare_tiles, radius=radius), "src long, dst long"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for tile_a, tile_b in zip(batch["own_members"], batch["members"]):
            left = tile_a.values.to_numpy().view(np.uint64)
            right = tile_b.values.to_numpy().view(np.uint64)
            matches = []
            for start in range(0, len(left), COMPARISON_BLOCK_ROWS):
                distances = np.bitwise_count(
                    left[start : start + COMPARISON_BLOCK_ROWS, None] ^ right
                )
                matches.append(np.flatnonzero(distances <= radius) + start * len(right))
            rows, columns = np.divmod(np.concatenate(matches), len(right))
            nodes, endpoints = np.unique(
                np.concatenate([left[rows], right[columns]]), return_inverse=True
            )
            roots = nodes[find_component_labels(len(nodes), *np.split(endpoints, 2))]
            edges.append(np.stack([roots, nodes])[:, roots != nodes])
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1).astype(np.int64)), ["src", "dst"]
        )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, **tile_options: int
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``(doc_id, fingerprint, component_id, is_first, text_hash)``. The component ID is
    its smallest document ID, and is null only if all its IDs are null. ``is_first`` marks every occurrence of that
    document. Texts with no words have fingerprint 0 and are matched like any other. Fingerprints are deduplicated
    before comparison. Empty input returns no rows, and other columns are not read.
    ``tile_options`` is passed to ``build_similarity_edges`` and never affects the result.
    """
    get_shared_dir(documents.sparkSession)
    fingerprinted = documents.select(
        "doc_id",
        xxhash64(coalesce("text", lit(""))).alias("text_hash"),
        simhash(col("text"), shingle_words).alias("fingerprint"),
    ).checkpoint()
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    distinct_fingerprints = (
        fingerprinted.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"))
        .checkpoint()
    )

    components = connected_components(
        build_similarity_edges(distinct_fingerprints, radius, **tile_options)
    )
    nodes = (
        components.withColumnRenamed("node", "fingerprint")
        .join(distinct_fingerprints, "fingerprint")
        .checkpoint()
    )
    representatives = nodes.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        nodes, representatives, ["component"], ["fingerprint"]
    ).select("fingerprint", "leader")
    canonical_docs = distinct_fingerprints.join(
        assignments, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("first"))
    return salted_join(
        fingerprinted, canonical_docs, ["fingerprint"], ["doc_id", "text_hash"]
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
        "text_hash",
    )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row, the one with the smallest ID, per ``find_near_duplicates`` cluster, preserving all columns."""
    clusters = find_near_duplicates(documents, shingle_words, radius)
    return apply_dedup_decisions(
        documents, clusters.withColumnRenamed("is_first", "kept")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical ID, duplicate group size and the SHA-256 of its text without whitespace."""
    documents = ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return find_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(squeezed) AS text_sha256
FROM bare
WINDOW copies AS (PARTITION BY squeezed ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate cluster (Hamming distance <= 2)."""
    documents = ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    clusters = find_near_duplicates(documents, shingle_words=3, radius=2)
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
