"""SentencePiece encoding and decoding, with suffix-array matching for the encoder.

The words of a batch are deduplicated, concatenated and indexed with a suffix array. A binary search per vocabulary
piece finds all of its occurrences at once. The matches form the edges of a lattice, which are sorted by position
and then relaxed.

Edge relaxation depends on the model type. A unigram model selects the highest-scoring path (Viterbi). A BPE model
selects the path its merges would produce: the unique path on which every pair of adjacent pieces, when encoded in
isolation, yields the same two pieces (Berglund and van der Merwe 2023).
"""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from epiloom.llm.text import map_texts, concat_ranges, run_start_mask, iter_batch_slices
from epiloom.primitives.arrays import split_into_lists
from epiloom.runtime import ensure_parallelism

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\u2581"

BATCH_BYTES = 1 << 22
BLOCK_CHARACTERS = 1 << 18
# Below this many edges, a scalar loop is faster than vectorized relaxation.
MIN_WAVE_SIZE = 64
CACHE_SLOTS = 2_097_143


class _Lattice(NamedTuple):
    """Lattice edges sorted by end offset within their span. A span, usually a word, lies between two boundaries that
    no edge crosses. The edges in wavefront ``waves[k]:waves[k + 1]`` end k + 1 characters into their span.
    """

    ends: np.ndarray
    pieces: np.ndarray
    waves: np.ndarray
    is_cut: np.ndarray


class PieceTokenizer:
    """Tokenizer for SentencePiece models with byte fallback and no user-defined symbols.

    ``model_path`` is read only on the driver, and defaults to the 32k model in the directory given by the
    ``TOKENIZER_DIR`` environment variable. ``model_type`` is ``bpe`` or ``unigram`` and must match the trained model.
    """

    def __init__(self, model_path: str | None = None, model_type: str = "bpe"):
        if model_type not in ("bpe", "unigram"):
            raise ValueError("model_type must be bpe or unigram")
        if not model_path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give a model_path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
            )
        self.model_type = model_type
        self.model = SentencePieceProcessor(
            model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        model = self.model
        ids = list(range(self.model.get_piece_size()))
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if self.unknown in self.byte_ids:
            raise ValueError(
                "The model has no byte fallback, so it cannot encode every text"
            )

        is_special = np.any(
            [
                model.is_unknown(ids),
                model.is_control(ids),
                model.is_unused(ids),
                model.is_byte(ids),
            ],
            0,
        )
        self.spellings = [
            "" if special else piece
            for piece, special in zip(model.id_to_piece(ids), is_special)
        ]
        self.scores = np.array(model.get_score(ids))
        self.score_of = {
            piece: score
            for piece, score in zip(self.spellings, self.scores.tolist())
            if piece
        }
        if not set("".join(self.spellings)) <= self.score_of.keys():
            raise ValueError(
                "The model has pieces whose characters are no pieces themselves"
            )
        self.lengths = np.array([len(piece) or 1 for piece in self.spellings])
        self.joined_pairs = {
            pair for piece in self.spellings for pair in pairwise(map(ord, piece))
        }
        self.joined_before_space = [
            left for left, right in self.joined_pairs if right == ord(SPACE_MARKER)
        ]
        self.searched = np.array(
            sorted(np.flatnonzero(~is_special), key=self.spellings.__getitem__)
        )

        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode() for piece in self.spellings
        ]
        surfaces[self.unknown] = " \u2047 ".encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())

        # Caches, populated lazily on the executors.
        self._bounds: tuple[np.ndarray, np.ndarray] | None = None
        self._verdicts: np.ndarray | None = None
        self._histories: dict[int, list[tuple[str, str, float]]] = {}

    def encode(self, text: Column) -> Column:
        """Encode a text column as piece IDs, without BOS or EOS tokens. Null or empty text yields an empty array.

        Long texts are normalized in full and then encoded in blocks, split only where no piece can cross the boundary.
        """
        return map_texts(text, self._encode, "array<int>", BATCH_BYTES)

    def decode(self, ids: Column) -> Column:
        """Decode a column of piece ID arrays to text.

        This is the inverse of ``encode`` up to the model's normalization, under which U+2581 becomes a space.
        Control pieces and null arrays decode to an empty string. Unknown, null or out-of-range IDs decode to U+2047
        surrounded by spaces, and invalid UTF-8 bytes to U+FFFD.
        """

        @arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._decode(id_lists[start : start + 256])
                    for start in range(0, len(id_lists), 256)
                ]
            )

        return make_valid_utf8(decode_batch(coalesce(ids, array())).cast("string"))

    def encode_documents(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns with ``token_ids``, ``n_tokens`` and ``round_trip`` (decoding restores the text).

        Encoding and decoding run in a single pass, and batches are streamed from the worker as they finish. Duplicate
        rows are preserved, and empty input yields empty output. Output columns replace ``keep`` columns of the same name.
        """
        result_schema = StructType.fromDDL(
            "token_ids array<int>, n_tokens long, round_trip boolean"
        )
        passthrough_cols = [
            name
            for name in dict.fromkeys(keep)
            if name.lower() not in result_schema.names
        ]
        output_cols = [*passthrough_cols, *result_schema.names]

        def encode_and_verify(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch.columns[-1], BATCH_BYTES)
            ):
                *passthrough_arrays, texts = chunk.columns
                ids = self._encode(texts)
                round_trip_ok = pc.equal(self._decode(ids), texts.cast(pa.binary()))
                yield pa.record_batch(
                    [
                        *passthrough_arrays,
                        ids,
                        ids.value_lengths().cast(pa.int64()),
                        round_trip_ok,
                    ],
                    output_cols,
                )

        # Alias the text to an output column name so it cannot collide with a passthrough column.
        input_df = documents.select(
            *passthrough_cols,
            make_valid_utf8(coalesce("text", lit(""))).alias("token_ids"),
        )
        return input_df.mapInArrow(
            encode_and_verify,
            StructType(input_df.schema.fields[:-1] + result_schema.fields),
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        piece_ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < len(self.surfaces)), piece_ids, self.unknown
        )
        decoded = pc.binary_join(
            split_into_lists(
                self.surfaces.take(piece_ids), id_lists.value_lengths().to_numpy()
            ),
            b"",
        )
        if self.model.normalize("a").startswith(SPACE_MARKER):
            return pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, ""),
                decoded,
            )
        return decoded

    def _encode(self, texts: pa.Array, block_size: int = BATCH_BYTES) -> pa.Array:
        normalised = [self.model.normalize(text) for text in texts.to_pylist()]
        if len(normalised) != 1 or len(normalised[0]) <= block_size:
            return self._encode_normalised(normalised)
        blocks = self._blocks(normalised[0], block_size, ord)
        ids = pa.concat_arrays(
            [self._encode_normalised([block]).flatten() for block in blocks]
        )
        return split_into_lists(ids, [len(ids)])

    def _encode_normalised(self, normalised: list[str]) -> pa.Array:
        """Split texts into words at boundaries no piece can cross, and encode each distinct word once per batch."""
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
        text_offsets = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.append(code_points == ord(SPACE_MARKER), True)
        for code_point in self.joined_before_space:
            is_boundary[1:] &= code_points != code_point
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * word_offsets), pa.py_buffer(code_points)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        encoded_words = self._encode_words(words.dictionary).take(words.indices)
        id_offsets = encoded_words.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return split_into_lists(encoded_words.values, np.diff(id_offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        # Separate words with NUL: no piece contains it, so no match can span two words.
        code_points = np.frombuffer(
            bytes(4).join([*words.to_numpy(zero_copy_only=False), b""]), np.uint32
        )
        separators = np.cumsum(pc.binary_length(words).to_numpy() // 4 + 1) - 1
        piece_by_end = np.concatenate(
            [
                self._segment(block)
                for block in self._blocks(code_points, BLOCK_CHARACTERS, int)
            ]
        )
        piece_by_end[separators] = -1
        end_positions = np.flatnonzero(piece_by_end >= 0)
        piece_ids = piece_by_end[end_positions]

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        oov_code_points = code_points[end_positions[piece_ids == self.unknown]]
        id_counts = np.ones(len(piece_ids), np.int64)
        id_counts[piece_ids == self.unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_code_points, side="right"
        )
        ids = np.repeat(piece_ids, id_counts)
        oov_bytes = oov_code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        id_offsets = np.append(0, np.cumsum(id_counts))[
            np.searchsorted(end_positions, separators)
        ]
        return split_into_lists(pa.array(ids), np.diff(id_offsets, prepend=0))

    def _blocks(
        self, text: str | np.ndarray, size: int, to_code_point: Callable[..., int]
    ) -> Iterator[str | np.ndarray]:
        """Split a string or code point array into blocks of about ``size``, at boundaries no piece can cross."""
        start = 0
        while start < len(text):
            stop = start + size
            while (
                stop < len(text)
                and (to_code_point(text[stop - 1]), to_code_point(text[stop]))
                in self.joined_pairs
            ):
                stop += 1
            yield text[start:stop]
            start = stop

    def _segment(self, code_points: np.ndarray) -> np.ndarray:
        """Return the ID of the piece ending at each character on the selected path, or -1 if none ends there."""
        lattice = self._match(code_points)
        last_piece = (
            self._relax_merges(lattice)
            if self.model_type == "bpe"
            else self._relax_scores(lattice)
        )
        piece_by_end = np.full(len(last_piece), -1, np.int32)
        ends = np.flatnonzero(lattice.is_cut)[1:]
        while len(ends):
            piece_by_end[ends] = piece_ids = last_piece[ends]
            ends = ends - self.lengths[piece_ids]
            ends = ends[~lattice.is_cut[ends]]
        return piece_by_end[1:]

    def _match(self, code_points: np.ndarray) -> _Lattice:
        size = len(code_points)
        max_piece_length = int(self.lengths.max())
        if self._bounds is None:
            lower_bounds = np.array(
                [self.spellings[piece_id] for piece_id in self.searched],
                f"U{max_piece_length}",
            )
            self._bounds = lower_bounds, np.strings.ljust(
                lower_bounds, max_piece_length, "\U0010ffff"
            )
        suffix_array = build_suffix_array(code_points, max_piece_length)
        windows = np.ndarray(
            size,
            f"U{max_piece_length}",
            np.pad(code_points, (0, max_piece_length)),
            strides=(4,),
        )
        first_matches = np.searchsorted(
            windows, self._bounds[0], side="left", sorter=suffix_array
        )
        match_counts = (
            np.searchsorted(windows, self._bounds[1], side="right", sorter=suffix_array)
            - first_matches
        )
        starts = suffix_array[concat_ranges(first_matches, match_counts)]
        ends = starts + np.repeat(self.lengths[self.searched], match_counts)

        positions = np.arange(size + 1)
        max_ends = positions[1:].copy()
        np.maximum.at(max_ends, starts, ends)
        is_boundary = np.append(True, np.maximum.accumulate(max_ends) == positions[1:])
        span_offsets = np.append(
            0, positions[1:] - np.maximum.accumulate(positions * is_boundary)[:-1]
        )
        position_by_rank = np.sort(span_offsets << 32 | positions) & 0xFFFFFFFF
        ranks = np.empty_like(positions)
        ranks[position_by_rank] = positions << 32
        edges = ranks[ends] | np.repeat(self.searched, match_counts)
        edges.sort()
        wave_offsets = np.searchsorted(
            edges, np.cumsum(np.bincount(span_offsets)) << 32
        )
        return _Lattice(
            position_by_rank[edges >> 32], edges & 0xFFFFFFFF, wave_offsets, is_boundary
        )

    def _relax_scores(self, lattice: _Lattice) -> np.ndarray:
        """Run the Viterbi forward pass and return the last piece of the best path to each position."""
        last_piece = np.full(len(lattice.is_cut), self.unknown)
        best_scores = np.full(len(lattice.is_cut), -np.inf)
        for wave_start, wave_stop in pairwise(lattice.waves):
            ends = lattice.ends[wave_start:wave_stop]
            piece_ids = lattice.pieces[wave_start:wave_stop]
            starts = ends - self.lengths[piece_ids]
            path_scores = (
                np.where(lattice.is_cut[starts], 0, best_scores[starts])
                + self.scores[piece_ids]
            )
            np.maximum.at(best_scores, ends, path_scores)
            last_piece[ends[path_scores == best_scores[ends]]] = piece_ids[
                path_scores == best_scores[ends]
            ]
        return last_piece

    def _relax_merges(self, lattice: _Lattice) -> np.ndarray:
        """Return the last piece of the BPE encoding up to each position. Exactly one edge ending there is valid."""
        if self._verdicts is None:
            self._verdicts = np.full(CACHE_SLOTS, -2)
        vocab_size = len(self.spellings)
        last_piece = np.full(len(lattice.is_cut), self.unknown)
        num_relaxed = 0
        for edge_start, edge_stop in pairwise(lattice.waves):
            if edge_stop - edge_start < MIN_WAVE_SIZE:
                break
            ends = lattice.ends[edge_start:edge_stop]
            piece_ids = lattice.pieces[edge_start:edge_stop]
            num_relaxed = edge_stop
            starts = ends - self.lengths[piece_ids]
            pair_keys = (
                np.where(lattice.is_cut[starts], self.unknown, last_piece[starts])
                * vocab_size
                + piece_ids
            )
            # Each cache slot stores 2 * pair key, with the low bit set if the second piece can follow the first.
            cache_entries = self._verdicts[pair_keys % CACHE_SLOTS]
            cache_misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = np.array(
                [
                    2 * key + self._can_follow(*divmod(key, vocab_size))
                    for key in new_keys.tolist()
                ],
                int,
            )
            self._verdicts[new_keys % CACHE_SLOTS], cache_entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
            valid_edges = np.flatnonzero(cache_entries & 1)
            last_piece[ends[valid_edges]] = piece_ids[valid_edges]

        pair_cache = {}
        for edge_start in range(num_relaxed, len(lattice.ends), BLOCK_CHARACTERS):
            ends, piece_ids = (
                values[edge_start : edge_start + BLOCK_CHARACTERS]
                for values in (lattice.ends, lattice.pieces)
            )
            for start, end, piece_id in zip(
                (ends - self.lengths[piece_ids]).tolist(),
                ends.tolist(),
                piece_ids.tolist(),
            ):
                pair = (
                    self.unknown if lattice.is_cut[start] else last_piece.item(start)
                ), piece_id
                if pair not in pair_cache:
                    pair_cache[pair] = self._can_follow(*pair)
                if pair_cache[pair]:
                    last_piece[end] = piece_id
        return last_piece

    def _can_follow(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in priority order and check that no merge across their boundary applies first."""
        left_history = self._history(left)
        right_history = self._history(right)
        if right_history[-1][0] != self.spellings[right]:
            return False
        left_step = right_step = 0
        while left != self.unknown:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self.score_of.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                break
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1
        return True

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return a piece's BPE merge history as one (first symbol, last symbol, next merge score) tuple per step."""
        if piece_id not in self._histories:
            symbols = list(self.spellings[piece_id]) or [""]
            states = []
            while not states or states[-1][2] > -math.inf:
                scores = [
                    self.score_of.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ] or [-math.inf]
                states.append((symbols[0], symbols[-1], max(scores)))
                merge_index = scores.index(max(scores))
                symbols[merge_index : merge_index + 2] = [
                    "".join(symbols[merge_index : merge_index + 2])
                ]
            self._histories[piece_id] = states
        return self._histories[piece_id]


def build_suffix_array(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` characters (Manber and Myers 1993).

    Each pass sorts by a key that packs as many ranks from the previous pass as fit in 63 bits.
    """
    ranks = np.cumsum(np.bincount(code_points) > 0)[code_points]
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        keys = ranks.copy()
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        suffix_array = np.argsort(keys)
        prefix_length = ranks_per_key * prefix_length
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array]))


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece IDs, token count and round-trip check result."""
    return PieceTokenizer(model_path).encode_documents(
        ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
