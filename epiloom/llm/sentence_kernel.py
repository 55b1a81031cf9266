"""A gap-weighted subsequence kernel over whole sentences (Lodhi et al. 2002), evaluated against landmark strings.

Word boundaries are ordinary characters that a subsequence can include or skip. As a result, ``mo ron``, ``moxron`` and
``morons`` all contain the subsequences of ``moron``, at the cost of one extra gap, while a word that is missing one of
its letters matches few of them.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiloom.llm.text import (
    classify_characters,
    to_code_points,
    concat_ranges,
    iter_batch_slices,
)
from epiloom.llm.toxicity import IGNORED, ALPHABET_SIZE, symbol_of
from epiloom.primitives.arrays import split_into_lists

# Longer sentences are split into windows. Any substring no longer than the overlap is fully contained in a window.
WINDOW_SIZE = 320
WINDOW_OVERLAP = 64
# Bytes of text matched per slice, sized so that the trie traversal stays in the CPU cache.
MATCH_BYTES = 1 << 17

WHITESPACE_CHAR_CLASS = r"\s\v\pZ"
SENTENCE_END_PATTERN = rf"[.!?][^\pL{WHITESPACE_CHAR_CLASS}]*[{WHITESPACE_CHAR_CLASS}]"
IGNORED_CHARS_PATTERN = rf"[^\pL{WHITESPACE_CHAR_CLASS},;:/]+"
IRREGULAR_SEPARATOR_PATTERN = r"\PL{2,}|[^\pL ]"
SPACED_LETTERS_PATTERN = re.compile(r" (?=. )(?<= . )")


def split_sentences(texts: pa.Array) -> pa.Array:
    """Split each text into a list of letter-only sentences, with one space before, between and after the words.

    A sentence ends at a newline, or at terminal punctuation followed by whitespace. Digits and symbols are dropped and
    runs of single letters are joined. Sentences longer than ``WINDOW_SIZE`` characters become overlapping windows.
    """
    delimited = pc.replace_substring_regex(
        texts.cast(pa.string()), SENTENCE_END_PATTERN, "\n"
    )
    lines = pc.split_pattern(
        pc.replace_substring_regex(delimited, IGNORED_CHARS_PATTERN, ""), "\n"
    )
    normalised = pc.replace_substring_regex(
        add_word_boundaries(lines.flatten()), IRREGULAR_SEPARATOR_PATTERN, " "
    )
    has_words = pc.not_equal(normalised, " ")
    text_ids = pc.list_parent_indices(lines).filter(has_words)

    windows, counts = [], [0] * len(texts)
    for text_id, line in zip(
        text_ids.to_numpy().tolist(),
        normalised.filter(has_words).to_numpy(zero_copy_only=False),
    ):
        sentence = SPACED_LETTERS_PATTERN.sub("", line)
        for start in range(
            0, max(len(sentence) - WINDOW_OVERLAP, 1), WINDOW_SIZE - WINDOW_OVERLAP
        ):
            windows.append(sentence[start : start + WINDOW_SIZE])
            counts[text_id] += 1
    return split_into_lists(pa.array(windows, pa.string()), np.array(counts, np.int64))


def add_word_boundaries(words: pa.Array) -> pa.Array:
    """Pad each string with a space on both sides, so that a word can be treated as a sentence."""
    return pc.binary_join_element_wise("", words, "", " ")


@dataclass(frozen=True)
class SentenceKernel:
    """The dot product of two sentences' weight vectors over all subsequences of ``length`` characters.

    An occurrence can skip up to ``max_gap`` characters in total, and each skip multiplies its weight by ``decay``. The
    summed weight of a subsequence is capped at 1, so repetition cannot inflate a harmless partial match. A word shorter
    than ``length``, including its two boundaries, counts as a single subsequence without gaps.
    """

    length: int = 6
    max_gap: int = 3
    decay: float = 0.7

    def blocks(
        self, words: pa.Array, landmarks: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the word-by-landmark kernel matrix as (row slice, block) pairs."""
        return LandmarkIndex(self, landmarks).blocks(add_word_boundaries(words))


class LandmarkIndex:
    """A trie of the landmarks' subsequences. Other subsequences do not affect kernel values and are not traversed.

    Each of the ``words`` is treated as a sentence, and its weights are L2-normalised. A node's ID is its row index in
    ``children``; 0 is the dead state and 1 is the root.
    """

    def __init__(self, kernel: SentenceKernel, words: pa.Array):
        self.kernel = kernel
        self.landmarks = add_word_boundaries(words)
        edges: dict[int, int] = {}
        for landmark in self.landmarks.to_pylist():
            for subsequence in self._subsequences(
                [symbol_of(character) for character in landmark]
            ):
                node = 1
                for symbol in subsequence:
                    node = edges.setdefault(
                        node * ALPHABET_SIZE + symbol, len(edges) + 2
                    )
        self.children = np.zeros((len(edges) + 2, ALPHABET_SIZE), np.int32)
        self.children.put(list(edges), list(edges.values()))
        self.is_leaf = ~self.children.any(axis=1)

        self.holders, self.leaves, weights = self.vectors(self.landmarks)
        self.norms = np.sqrt(np.bincount(self.holders, weights * weights))
        self.weights = weights / self.norms[self.holders]

    def _subsequences(self, symbols: list[int]) -> Iterator[list[int]]:
        length = self.kernel.length
        max_span = self.kernel.length + self.kernel.max_gap
        if len(symbols) < length:
            yield symbols
        for start, first in enumerate(symbols):
            yield from (
                [first, *rest]
                for rest in combinations(
                    symbols[start + 1 : start + max_span], length - 1
                )
            )

    def vectors(self, sentences: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors over the landmarks' subsequences as (sentence, leaf, weight) arrays, sorted by leaf."""
        length = self.kernel.length
        max_gap = self.kernel.max_gap
        # Pad by more than the maximum gap so that no subsequence spans two sentences.
        code_points, lengths = to_code_points(
            pc.binary_join_element_wise(sentences, "\0" * (max_gap + 1), "")
        )
        symbols = np.append(
            classify_characters(code_points, symbol_of),
            np.full(length + max_gap, IGNORED, np.uint8),
        )
        matches = self._follow(
            symbols, np.arange(len(code_points)), np.ones(len(code_points), np.int32)
        )
        starts, leaves, weights = map(np.concatenate, zip(*matches))
        sentence_ids = np.searchsorted(np.cumsum(lengths), starts, side="right")
        packed_keys, inverse = np.unique(
            leaves.astype(np.int64) << 32 | sentence_ids, return_inverse=True
        )
        return (
            packed_keys & 0xFFFFFFFF,
            packed_keys >> 32,
            np.minimum(np.bincount(inverse, weights), 1.0),
        )

    def _follow(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        nodes: np.ndarray,
        depth: int = 0,
        skipped: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Advance each traversal by one symbol and recurse over all gaps. Yield (start, leaf, weight) for matches."""
        nodes = self.children.take(
            nodes * ALPHABET_SIZE + symbols[depth + skipped :].take(starts)
        )
        active = np.flatnonzero(nodes != 0)
        starts = starts.take(active)
        nodes = nodes.take(active)
        is_last = depth + 1 == self.kernel.length
        if is_last or not skipped:
            matched = np.flatnonzero(self.is_leaf.take(nodes))
            yield starts[matched], nodes[matched], np.full(
                len(matched), self.kernel.decay**skipped
            )
        if len(starts) and not is_last:
            for next_skipped in range(skipped, self.kernel.max_gap + 1):
                yield from self._follow(symbols, starts, nodes, depth + 1, next_skipped)

    def blocks(self, sentences: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the sentence-by-landmark kernel matrix as (row slice, block) pairs."""
        landmark_count = len(self.landmarks)
        for rows in iter_batch_slices(sentences, MATCH_BYTES):
            sentence_ids, leaves, weights = self.vectors(sentences[rows])
            starts = np.searchsorted(self.leaves, leaves)
            counts = np.searchsorted(self.leaves, leaves, side="right") - starts
            matches = concat_ranges(starts, counts)
            cells = (
                np.repeat(sentence_ids * landmark_count, counts) + self.holders[matches]
            )
            products = np.repeat(weights, counts) * self.weights[matches]
            yield rows, np.bincount(
                cells, products, (rows.stop - rows.start) * landmark_count
            ).reshape(-1, landmark_count)

    def matrix(self, sentences: pa.Array) -> np.ndarray:
        """Return the full sentence-by-landmark kernel matrix."""
        values = np.empty((len(sentences), len(self.landmarks)), np.float32)
        for rows, block in self.blocks(sentences):
            values[rows] = block
        return values

    def gram_matrix(self) -> np.ndarray:
        """Return the pairwise kernel matrix of the landmarks."""
        return self.matrix(self.landmarks) / self.norms[:, None]

    def weighted_sums(
        self, sentences: pa.Array, coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute ``matrix(sentences) @ coefficients`` without materialising the matrix."""
        leaf_weights = np.bincount(
            self.leaves, self.weights * coefficients[self.holders], len(self.children)
        )
        sums = np.zeros(len(sentences))
        for rows in iter_batch_slices(sentences, MATCH_BYTES):
            sentence_ids, leaves, weights = self.vectors(sentences[rows])
            sums[rows] = np.bincount(
                sentence_ids, weights * leaf_weights[leaves], rows.stop - rows.start
            )
        return sums
