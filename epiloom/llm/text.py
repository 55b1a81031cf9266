"""Utilities for converting Arrow batches of texts into the flat character and word arrays used by the operators."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

SLICE_BYTES = 1 << 21
# Overhead added to each row's text size, so that slices of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 256

# Patterns that extend a block of a long text past its target size, to the next word or character boundary.
WORD_REMAINDER_PATTERN = re.compile(f"[^{WHITESPACE}]*+".encode())
UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xbf]*+")


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole rows, each about ``slice_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    start = 0
    while start < len(texts):
        limit = slice_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def is_oversized_text(texts: pa.Array, slice_bytes: int) -> bool:
    """Check whether a batch slice is a single text over ``slice_bytes``, which a kernel should process in blocks."""
    return len(texts) == 1 and texts[0].as_buffer().size > slice_bytes


def iter_text_blocks(
    texts: pa.Array,
    block_bytes: int,
    remainder_pattern: re.Pattern = WORD_REMAINDER_PATTERN,
) -> Iterator[pa.Array]:
    """Yield a batch slice unchanged or, if it is one oversized text, its consecutive blocks as one-element arrays."""
    if not is_oversized_text(texts, block_bytes):
        yield texts
        return
    content, end = memoryview(texts[0].as_buffer()), 0
    while end < len(content):
        start = end
        end = remainder_pattern.match(content, end + block_bytes).end()
        yield pa.array([bytes(content[start:end])], texts.type)


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised ``kernel`` to a text column, in slices that bound its working memory.

    Kernels expand every character into tens of bytes, which Spark's batch size does not account for. Nulls are passed
    to the kernel as empty strings, and malformed UTF-8 as replacement characters.
    """

    @arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in iter_batch_slices(texts, slice_bytes)]
        )

    return apply_kernel(make_valid_utf8(coalesce(text, lit(""))))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points, and the length of each text in code points."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def classify_characters(
    code_points: np.ndarray, classify: Callable[[str], int], dtype: type = np.uint8
) -> np.ndarray:
    """Map each code point to its class, calling ``classify`` once per distinct character."""
    unique_code_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    lookup_table = np.zeros(unique_code_points.max(initial=0) + 1, dtype)
    lookup_table[unique_code_points] = [
        classify(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup_table[code_points]
