"""Tests that fingerprints, statistics and token IDs are independent of the block size used to read long texts."""

import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from epiloom.llm import dedup, quality
from epiloom.llm.pieces import PieceTokenizer
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_text

TEXTS = [
    *[text or "" for text in EDGE_CASE_TEXTS],
    " \n" + generate_text(1, 40),
    "ñ梦😀 " * 20,
    "one" + " " * 50 + "Two",
]


@pytest.fixture(scope="module", params=["words", "shingles", "statistics", "pieces"])
def kernel(request):
    """Return the function under test, which takes an array of texts and a block size."""
    if request.param == "pieces":
        return PieceTokenizer()._encode
    if request.param == "statistics":
        return quality._compute_text_statistics
    return lambda texts, block_size: dedup._compute_simhashes(
        texts, 1 if request.param == "words" else 3, block_size
    )


def test_results_are_independent_of_block_size(kernel):
    for text in TEXTS:
        expected = kernel(pa.array([text]), 1 << 30)
        for block_size in (1, 7) if len(text) < 20 else (len(text) // 5,):
            assert kernel(pa.array([text]), block_size) == expected


@pytest.mark.parametrize(
    ("read", "times"),
    [
        (partial(dedup._compute_simhashes, shingle_words=3), 3),
        (quality._compute_text_statistics, 15),
    ],
)
def test_peak_memory_is_bounded_for_20_mb_text(read, times):
    texts = pa.array([(generate_text(3, 1000) + " ") * 3300])
    tracemalloc.start()
    read(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < times * texts.nbytes
