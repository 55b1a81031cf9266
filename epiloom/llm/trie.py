"""An n-gram trie whose levels are Elias-Fano sequences in one memory-mapped file (Pibiri and Venturini 2017).

Level k stores the sorted k-grams. ``pointers`` holds the offset of the first child of each node in the previous level.
``words`` holds each child's word ID plus the last value of the preceding sibling group, so that the whole level is
one increasing sequence, and a child is found by a successor search relative to its context. Every node stores a
quantised log value. First-level nodes also store their exact count.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from epiloom.llm.text import concat_ranges, run_start_mask

BLOCK_SIZE = 128
# Number of input bytes unpacked into bits at a time during encoding.
CHUNK_BYTES = 1 << 16
# Quantisation step for base-10 logarithms, which are stored as 16-bit integers.
LOG_STEP = 1 / 1024


class EliasFano:
    """A non-decreasing sequence compressed to about 2 + log2(last value / length) bits per value.

    The low bits are bit-packed and the high bits are unary-coded. ``skips`` holds the first value of every block,
    so a lookup decodes only the blocks that it needs.
    """

    def __init__(self, data: np.ndarray):
        self.size, self.low_bits, high_bytes = data[:24].view(np.int64).tolist()
        highs_start = 24 + 8 * (-(-self.size // BLOCK_SIZE) + 1)
        self.skips = data[24:highs_start].view(np.int64)
        self.highs = data[highs_start : highs_start + high_bytes]
        lows = data[highs_start + high_bytes :]
        self.low_words = np.ndarray(len(lows) - 7, "<i8", lows, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty sequence of non-negative values as bytes."""
        low_bits = min(56, max(0, (int(values[-1]) // len(values)).bit_length() - 1))
        unary = np.zeros((int(values[-1]) >> low_bits) + len(values), bool)
        unary[(values >> low_bits) + np.arange(len(values))] = True
        highs = np.packbits(unary, bitorder="little")
        chunks = np.split(
            np.ascontiguousarray(values, "<i8").view(np.uint8),
            range(0, 8 * len(values), CHUNK_BYTES),
        )
        low_rows = (
            np.unpackbits(chunk, bitorder="little").reshape(-1, 64)[:, :low_bits]
            for chunk in chunks
        )
        lows = np.concatenate(
            [np.packbits(rows, bitorder="little") for rows in low_rows]
        )
        header = np.concatenate(
            [[len(values), low_bits, len(highs)], values[::BLOCK_SIZE], values[-1:]],
            dtype=np.int64,
        )
        return np.concatenate(
            [header.view(np.uint8), highs, lows, np.zeros(8, np.uint8)]
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        is_needed = self._needed(indices // BLOCK_SIZE)
        _, values = self._decode(np.flatnonzero(is_needed))
        return values[
            indices - (np.cumsum(~is_needed) * BLOCK_SIZE)[indices // BLOCK_SIZE]
        ]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target, or -1 if it is absent. The sequence must be strictly increasing."""
        indices, values = self._decode(
            np.flatnonzero(
                self._needed(np.searchsorted(self.skips[1:-1], targets, "right"))
            )
        )
        successors = np.searchsorted(values[:-1], targets)
        return np.where(values[successors] == targets, indices[successors], -1)

    def _needed(self, blocks: np.ndarray) -> np.ndarray:
        """Return a mask of blocks to decode, filling gaps in a dense range as contiguous blocks decode much faster."""
        is_needed = np.zeros(len(self.skips) - 1, bool)
        is_needed[blocks] = True
        if (
            blocks.size
            and (span := is_needed[blocks.min() : blocks.max() + 1]).mean() > 0.3
        ):
            span[:] = True
        return is_needed

    def _decode(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.minimum(BLOCK_SIZE, self.size - blocks * BLOCK_SIZE)
        starts = (self.skips[blocks] >> self.low_bits) + blocks * BLOCK_SIZE
        ends = (self.skips[blocks + 1] >> self.low_bits) + blocks * BLOCK_SIZE + counts
        if len(blocks) and blocks[-1] - blocks[0] < len(blocks):
            indices = np.arange(
                blocks[0] * BLOCK_SIZE, blocks[0] * BLOCK_SIZE + counts.sum()
            )
            unary = np.unpackbits(
                self.highs[starts[0] // 8 : ends[-1] // 8 + 1], bitorder="little"
            )[starts[0] % 8 :]
            set_bits = np.flatnonzero(unary.view(bool))[: len(indices)] + starts[0]
        else:
            indices = concat_ranges(blocks * BLOCK_SIZE, counts)
            bits = concat_ranges(starts, ends - starts)
            set_bits = bits[
                np.flatnonzero(
                    (self.highs[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1).view(
                        bool
                    )
                )
            ]
        offsets = indices * self.low_bits
        lows = self.low_words[offsets >> 3] >> (offsets & 7) & (
            (1 << self.low_bits) - 1
        )
        return indices, (set_bits - indices) << self.low_bits | lows


class TrieLevel(NamedTuple):
    """The sorted nodes of one level: parent indices in the previous level, word IDs and log values.

    In the first level, all ``parents`` are 0 and ``counts`` is set.
    """

    parents: np.ndarray
    words: np.ndarray
    logarithms: np.ndarray
    counts: np.ndarray | None = None


def write_trie(uri: str, vocabulary: np.ndarray, levels: Iterable[TrieLevel]) -> None:
    """Write the levels to ``uri``. Word IDs index into ``vocabulary``: a leading 0, then the sorted word keys."""
    arrays = {"vocabulary": EliasFano.encode(vocabulary[1:])}
    n_parents = 1
    for depth, (parents, words, logarithms, counts) in enumerate(levels):
        child_counts = np.bincount(parents, minlength=n_parents)
        deltas = np.where(
            run_start_mask(parents), words, np.diff(words, prepend=np.int32(0))
        )
        arrays[f"pointers_{depth}"] = EliasFano.encode(_prefix_sums(child_counts))
        arrays[f"words_{depth}"] = EliasFano.encode(_prefix_sums(deltas))
        arrays[f"logarithms_{depth}"] = np.rint(logarithms / LOG_STEP).astype("<i2")
        if depth == 0:
            arrays["counts"] = EliasFano.encode(_prefix_sums(counts))
        n_parents = len(words)

    table = pa.table(
        {
            name: pa.array([values.tobytes()], pa.large_binary())
            for name, values in arrays.items()
        }
    )
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)


class Trie:
    """Reader for a stored trie. Local files are memory-mapped; remote files are read fully into memory."""

    def __init__(self, uri: str):
        file_system, path = _resolve_filesystem(uri)
        is_local = isinstance(file_system, LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        self.arrays = {
            name: np.frombuffer(batch[name].buffers()[2], np.uint8)
            for name in batch.column_names
        }

    def word_numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the word ID for each key, or 0 if it is out of vocabulary."""
        return EliasFano(self.arrays["vocabulary"]).find(keys) + 1

    def walk(
        self, columns: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the trie with columns of IDs from ``word_numbers``, yielding each level's matching rows and nodes.

        Adjacent rows with the same prefix share a lookup, so sorted input is fastest.
        """
        rows = np.arange(len(columns[0]))
        nodes = np.zeros(len(columns[0]), np.int64)
        for level, column in enumerate(columns):
            words = EliasFano(self.arrays[f"words_{level}"])
            pointers = EliasFano(self.arrays[f"pointers_{level}"])
            word_ids = column[rows]
            run_starts = np.flatnonzero(run_start_mask(nodes, word_ids))
            word_ids = word_ids[run_starts]
            is_new = run_start_mask(nodes[run_starts])
            contexts = nodes[run_starts[is_new]]
            bases, maxima = words.at(
                pointers.at(np.stack([contexts, contexts + 1]))
            ).take(np.cumsum(is_new) - 1, axis=1)
            candidates = np.flatnonzero((word_ids > 0) & (bases + word_ids <= maxima))
            children = np.full(len(run_starts), -1)
            children[candidates] = words.find((bases + word_ids)[candidates]) - 1
            nodes = np.repeat(children, np.diff(run_starts, append=len(rows)))
            matches = np.flatnonzero(nodes >= 0)
            rows, nodes = rows[matches], nodes[matches]
            yield rows, nodes

    def logarithms(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the dequantised log values of the given nodes at ``level``."""
        return self.arrays[f"logarithms_{level}"].view("<i2")[nodes] * LOG_STEP

    def counts(self, nodes: np.ndarray) -> np.ndarray:
        """Return the counts of the given first-level nodes."""
        before, after = EliasFano(self.arrays["counts"]).at(
            np.stack([nodes, nodes + 1])
        )
        return after - before


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
