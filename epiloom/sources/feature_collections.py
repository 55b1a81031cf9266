"""Parallel reader and writer for GeoJSON FeatureCollection files of any size.

A task that starts mid-file cannot distinguish a structural brace from one inside a string. The file is therefore read
as *blocks* that start at a ``{``. Each block records its quote count and its net change in brace depth, both for
starting outside a string and for starting inside one. Prefix sums over the blocks then give each block's initial
parser state (Ge et al. 2019). Using that state, each block is split into objects, and objects that span blocks are
reassembled. Parsing does not depend on line breaks, and no task holds more than a batch of blocks or one Feature.
"""

import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from epiloom.runtime import ensure_parallelism
from epiloom.sources.storage import work_table

BLOCK_BYTES = 1 << 18

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_LAST_KEY_PATTERN = re.compile(rb'("[^"]*+")\s*+:[^"]*+\Z')

_BLOCK_SCHEMA = "file string, split long, part long, text binary, quotes long, if_outside long, if_inside long"
# A segment is all or part of a direct child object of the collection. One with null text holds its block's last key.
_SEGMENT_SCHEMA = (
    "file string, block long, member string, begins boolean, ends boolean, text binary"
)
_SEGMENT_TYPES = (
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.bool_(),
    pa.bool_(),
    pa.binary(),
)


def read_collection_members(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the JSON ``text`` of every object directly under the root object of a ``file``, or in one of its arrays.

    ``member`` is the object's top-level key, such as ``features`` or ``crs``. Unbalanced braces or quotes fail the
    job. The result is independent of ``block_bytes`` and of Spark's input splits.
    """
    fragments = spark.read.text(path, lineSep="{").select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    # Materialise the blocks because Spark may split a file differently on each read.
    blocks = work_table(
        fragments.mapInArrow(
            partial(_summarize_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
        )
    )
    joined = blocks.join(_compute_block_states(blocks), ["file", "split", "part"])
    segments = joined.select("file", "block", "in_string", "depth", "text").mapInArrow(
        _split_blocks, _SEGMENT_SCHEMA
    )
    return _merge_segments(work_table(segments))


def _scan_braces(masked: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each brace's offset, depth delta and preceding quote parity. Escape sequences must already be masked."""
    chars = np.frombuffer(masked, np.uint8)
    offsets = np.flatnonzero((chars == ord("{")) | (chars == ord("}")))
    quotes_before = np.searchsorted(np.flatnonzero(chars == ord('"')), offsets)
    return offsets, np.where(chars[offsets] == ord("{"), 1, -1), quotes_before % 2


def _summarize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate each input split's fragments into blocks, with their quote counts and depth deltas.

    No escape sequence ends with a brace, so none spans a block boundary.
    """
    part, current_split = 0, None
    for files, splits, fragments in (batch.columns for batch in batches):
        block_ids = (
            np.cumsum(pc.binary_length(fragments).to_numpy() + 1, dtype=np.int64)
            // block_bytes
        )
        group_keys = np.stack(
            [files.dictionary_encode().indices.to_numpy(), splits.to_numpy(), block_ids]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(group_keys).any(axis=0)) + 1, len(fragments)]
        ):
            split = files[start].as_py(), splits[start].as_py()
            is_file_start = split[1] == 0 and split != current_split
            text = (b"" if is_file_start else b"{") + b"{".join(
                fragments[start:end].to_pylist()
            )
            _, deltas, parities = _scan_braces(
                masked := _ESCAPE_PATTERN.sub(b"__", text)
            )
            row = (
                *split,
                part,
                text,
                masked.count(b'"'),
                deltas[parities == 0].sum(),
                deltas[parities == 1].sum(),
            )
            yield pa.record_batch(
                [[value] for value in row], _parse_column_names(_BLOCK_SCHEMA)
            )
            part, current_split = part + 1, split


def _compute_block_states(blocks: DataFrame) -> DataFrame:
    """Compute each block's sequence number in its file and its initial parser state (``in_string`` and ``depth``).

    A terabyte is four million blocks, and only their summary counts pass through the window.
    """
    file_window = Window.partitionBy("file").orderBy("split", "part")
    depth_delta = when(col("in_string") == 1, col("if_inside")).otherwise(
        col("if_outside")
    )
    is_unclosed = (col("depth") + depth_delta != 0) | (
        (col("in_string") + col("quotes")) % 2 == 1
    )
    states = work_table(
        blocks.withColumn(
            "in_string", (F.sum("quotes").over(file_window) - col("quotes")) % 2
        )
        .withColumn("depth", F.sum(depth_delta).over(file_window) - depth_delta)
        .withColumn("block", row_number().over(file_window))
        .withColumn("is_cut_off", lead("part").over(file_window).isNull() & is_unclosed)
        .select("file", "split", "part", "block", "in_string", "depth", "is_cut_off")
    )
    if truncated := states.filter(col("is_cut_off")).first():
        raise ValueError(f"{truncated.file} is not one complete JSON object")
    return states


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, block, *state in (
            [value.as_py() for value in row] for row in zip(*batch.columns)
        ):
            if segments := [
                (file, block, *segment) for segment in _split_block(*state)
            ]:
                yield pa.record_batch(
                    list(map(pa.array, zip(*segments), _SEGMENT_TYPES)),
                    _parse_column_names(_SEGMENT_SCHEMA),
                )


def _split_block(in_string: int, depth: int, text: bytes) -> Iterator[tuple]:
    """Yield a block's segments. Their member is ``None`` until a top-level key is found in the block."""
    offsets, deltas, parities = _scan_braces(masked := _ESCAPE_PATTERN.sub(b"__", text))
    offsets = offsets[parities == in_string]
    deltas = deltas[parities == in_string]
    depths = depth + np.cumsum(deltas)
    starts = [0] * (depth > 1) + offsets[(deltas > 0) & (depths == 2)].tolist()
    ends = (offsets[(deltas < 0) & (depths == 1)] + 1).tolist()

    def find_last_key(default: str | None, start: int, end: int) -> str | None:
        match = _LAST_KEY_PATTERN.search(masked, start, end)
        return (
            json.loads(text[match.start(1) : match.end(1)], strict=False)
            if match
            else default
        )

    member, prev_end = None, 0
    for index, (start, end) in enumerate(zip(starts, [*ends, len(text)])):
        member = find_last_key(member, prev_end, start)
        prev_end = end
        yield member, index > 0 or depth <= 1, index < len(ends), text[start:end]
    yield find_last_key(member, prev_end, len(text)), False, False, None


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Forward-fill member keys from earlier blocks and reassemble objects that span blocks.

    Only the segments of those objects are shuffled.
    """
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start, is_end = col("begins"), col("ends")
    last_member = F.max(when(isnull("text"), col("member")))
    opening_block = F.max(when(is_start & ~is_end, col("block")))
    block_context = work_table(
        segments.groupBy("file", "block").agg(
            last(last_member, ignorenulls=True)
            .over(preceding_blocks)
            .alias("earlier_member"),
            last(opening_block, ignorenulls=True)
            .over(preceding_blocks)
            .alias("opened_in"),
        )
    )
    filled = (
        segments.filter(isnotnull("text"))
        .join(block_context, ["file", "block"])
        .withColumns(
            {
                "member": coalesce("member", "earlier_member"),
                "text": col("text").cast("string"),
            }
        )
    )
    sorted_segments = sort_array(collect_list(struct("block", "text")))
    reassembled = (
        filled.filter(~(is_start & is_end))
        .groupBy("file", when(is_start, col("block")).otherwise(col("opened_in")))
        .agg(
            min_by("member", "block").alias("member"),
            array_join(sorted_segments["text"], "").alias("text"),
        )
    )
    columns = "file", "member", "text"
    return ensure_parallelism(
        filled.filter(is_start & is_end)
        .select(*columns)
        .union(reassembled.select(*columns))
    )


def _parse_column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def write_feature_collections(
    features: DataFrame, output_dir: str, members: dict | None = None
) -> None:
    """Write a single-column DataFrame of serialised Features to a new directory.

    Each task writes a complete FeatureCollection, including any extra top-level ``members``. Empty input produces an
    empty FeatureCollection.
    """
    header = json.dumps(
        {"type": "FeatureCollection", **(members or {}), "features": []}
    ).removesuffix("]}")

    def wrap_in_collection(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prefix = header
        for batch in batches:
            prefixes = pa.array([prefix] + [","] * (batch.num_rows - 1))
            prefix = ","
            yield pa.record_batch(
                {"line": pc.binary_join_element_wise(prefixes, batch[0], "")}
            )
        # Spark writes a file for the first partition even if it has no rows.
        if prefix != header or TaskContext.get().partitionId() == 0:
            yield pa.record_batch({"line": [prefix.removeprefix(",") + "]}"]})

    if features.isEmpty():
        features = features.sparkSession.range(1, numPartitions=1).select(lit(""))
    lines = features.toDF("feature").mapInArrow(wrap_in_collection, "line string")
    lines.write.option("maxRecordsPerFile", 0).text(output_dir)
