"""Utilities for rank-encoding and sorting n-gram rows, and for serializing them for a shuffle.

Rows are stored in columnar form. They are shuffled as *packets* of varints, which are several times smaller than
native Spark rows. A table of packets holds each packet's row count in ``size`` and its encoded data in ``columns``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiloom.primitives.arrays import split_into_lists

# A word's key is its 62-bit hash, or a small integer if it is a frequent word.
PAD, END, BEGIN, FIRST_WORD = range(4)
HASHED_KEY_OFFSET = 1 << 62
NUM_SHORT_KEYS = 1 << 19

PACKET_SCHEMA = "size long, columns array<binary>"
# Number of leading key columns to delta-encode. Adjacent sorted rows rarely share the prefix before a later column.
DELTA_ENCODED_KEYS = 2
VALUE_BATCH_SIZE = 1 << 15

Columns = Sequence[np.ndarray]
Packets = pa.Table | pa.RecordBatch


def rank_keys(columns: Iterable[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct word keys, including ``PAD``, and the columns encoded as 32-bit indices into them."""
    int32_columns, hashed_masks, hashes = [], [], []
    for column in columns:
        int32_columns.append(column.astype(np.int32))
        hashed_masks.append(column >= HASHED_KEY_OFFSET)
        hashes.append(column[hashed_masks[-1]])
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    first_hashed_id = FIRST_WORD + NUM_SHORT_KEYS
    rare_keys, rare_ranks = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    hashed_ids = (first_hashed_id + rare_ranks).astype(np.int32)[
        encoded.indices.to_numpy()
    ]

    is_used = np.zeros(first_hashed_id + len(rare_keys), bool)
    is_used[PAD] = True
    for column, mask, ids in zip(
        int32_columns,
        hashed_masks,
        np.split(hashed_ids, np.cumsum(list(map(len, hashes)))),
    ):
        column[mask] = ids
        is_used[column] = True
    ranks = np.cumsum(is_used, dtype=np.int32) - 1
    for column in int32_columns:
        column[:] = ranks[column]
    return (
        np.append(np.flatnonzero(is_used[:first_hashed_id]), rare_keys),
        int32_columns,
    )


def argsort_rows(ranks: Columns) -> np.ndarray:
    """Argsort rows of small integers. Each pass packs a few columns, last first, and the row index into one key."""
    index_bits = len(ranks[0]).bit_length()
    rank_bits = max(int(column.max(initial=1)) for column in ranks).bit_length()
    sort_idx = None
    for columns in batched(reversed(ranks), (63 - index_bits) // rank_bits):
        sort_keys = np.arange(len(ranks[0]))
        for i, column in enumerate(columns):
            reordered = column if sort_idx is None else column[sort_idx]
            sort_keys |= np.left_shift(
                reordered, index_bits + i * rank_bits, dtype=np.int64
            )
        sort_keys.sort()
        sort_keys &= (1 << index_bits) - 1
        sort_idx = sort_keys if sort_idx is None else sort_idx[sort_keys]
    return sort_idx


def search_rows(
    keys: np.ndarray, ranks: Columns, ngrams: np.ndarray, side: str = "left"
) -> np.ndarray:
    """Row-wise ``searchsorted``: find insertion points for word-key ``ngrams`` in sorted ``ranks`` of ``keys``."""
    num_rows = len(ranks[0])
    positions = np.zeros(len(ngrams), np.int64)
    for bit in reversed(range(num_rows.bit_length())):
        candidates = np.minimum(positions + (1 << bit), num_rows)
        is_before = side == "right"
        for column, query_keys in zip(reversed(ranks), ngrams.T[::-1]):
            row_keys = keys[column[candidates - 1]]
            is_before = (row_keys < query_keys) | (row_keys == query_keys) & is_before
        positions = np.where(is_before, candidates, positions)
    return positions


def pack_rows(
    keys: Iterable[np.ndarray], values: Iterable[np.ndarray], sizes: np.ndarray
) -> dict[str, pa.Array]:
    """Encode rows into packets of the given ``sizes``. Each packet must be non-empty and sorted by ``keys``."""
    packed, is_run_start = [], _packet_offsets(sizes)
    for column_idx, column in enumerate(keys):
        if column_idx < DELTA_ENCODED_KEYS:
            deltas = np.diff(column, prepend=0)
            column, is_run_start = np.where(
                is_run_start, column, deltas
            ), is_run_start | (deltas != 0)
        packed.append(encode_varints(column, sizes))
    packed += [encode_varints(column, sizes) for column in values]
    by_packet = pa.concat_arrays(packed).take(
        np.arange(len(packed) * len(sizes)).reshape(len(packed), -1).T.ravel()
    )
    return {
        "size": pa.array(sizes),
        "columns": split_into_lists(by_packet, np.full(len(sizes), len(packed))),
    }


def unpack_keys(packets: Packets, num_keys: int) -> Iterator[np.ndarray]:
    """Decode and yield each of the ``num_keys`` key columns, concatenated across all packets."""
    is_run_start = _packet_offsets(packets["size"].to_numpy())
    for column_idx in range(num_keys):
        column = unpack_column(packets, column_idx)
        if column_idx < DELTA_ENCODED_KEYS:
            run_starts = np.flatnonzero(is_run_start)
            is_run_start = is_run_start | (column != 0)
            # Subtract the previous run's total from each run's first value so the cumulative sum resets per run.
            column[run_starts[1:]] -= np.diff(
                np.cumsum(column)[run_starts[1:] - 1], prepend=0
            )
            np.cumsum(column, out=column)
        yield column


def unpack_column(packets: Packets, column_idx: int) -> np.ndarray:
    """Decode one column across all packets, without undoing delta encoding. Value columns follow the key columns."""
    return decode_varints(pc.list_element(packets["columns"], column_idx))


def _packet_offsets(sizes: np.ndarray) -> np.ndarray:
    is_packet_start = np.zeros(sizes.sum(), bool)
    is_packet_start[np.cumsum(sizes) - sizes] = True
    return is_packet_start


def encode_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode non-negative integers as varints (seven bits per byte), with ``sizes[i]`` values in byte string i."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, min(int(values.max(initial=0)).bit_length(), 22), 7):
        widths += (values >= 1 << bits).view(np.uint8)
    large_idx = np.flatnonzero(widths == 4)
    widths[large_idx] = np.searchsorted(
        128 ** np.arange(9), values[large_idx], side="right"
    )
    value_offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum(widths, dtype=np.int32, out=value_offsets[1:])
    offsets = value_offsets[np.append(0, np.cumsum(sizes))]

    data = np.empty(value_offsets[-1], np.uint8)
    for start in range(0, len(values), VALUE_BATCH_SIZE):
        remaining = values[start : start + VALUE_BATCH_SIZE]
        positions = value_offsets[:-1][start : start + VALUE_BATCH_SIZE].astype(np.intp)
        while len(remaining):
            has_more = remaining >= 128
            data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
            continuation_idx = np.flatnonzero(has_more)
            remaining = remaining[continuation_idx] >> 7
            positions = positions[continuation_idx] + 1
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def decode_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the varints in all byte strings. Each is read backwards from its last byte, the only one below 128."""
    data = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8)
    values = np.flatnonzero(data < 128)
    for start in range(0, len(values), VALUE_BATCH_SIZE):
        block = values[start : start + VALUE_BATCH_SIZE]
        positions, pending_idx, block[:] = block - 1, np.arange(len(block)), data[block]
        while len(continuation_idx := np.flatnonzero(data[positions] >= 128)):
            positions = positions[continuation_idx]
            pending_idx = pending_idx[continuation_idx]
            block[pending_idx] = block[pending_idx] << 7 | data[positions] & 127
            positions -= 1
    return values
