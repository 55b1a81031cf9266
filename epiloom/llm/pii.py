"""PII detection: validated regex patterns, plus a character-level BiLSTM-CRF that finds additional spans.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

import itertools
import operator
import re
import sys
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    transform,
    xxhash64,
)

from epiloom.llm.text import (
    classify_characters,
    to_code_points,
    map_texts,
    run_start_mask,
)
from epiloom.llm.training import (
    SampleLimits,
    Weights,
    sample_labelled_texts,
    minimise_with_adam,
)
from epiloom.primitives.arrays import lists_to_matrix, matrix_to_lists, split_into_lists
from epiloom.runtime import ensure_parallelism

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
Span = tuple[str, int, int]

# These patterns avoid quadratic backtracking: a run that is not an address is consumed, then fails validation.
PII_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PII_KINDS = tuple(PII_PATTERNS)

# The tagger's vocabulary is ASCII plus two placeholder symbols for all other characters.
FOREIGN_LETTER = 128
FOREIGN_SIGN = 129
SYMBOLS = 130
PAD_SYMBOL = ord("\n")
# BIO tags: 0 outside spans, 2k + 1 at the beginning of a span of kind k, and 2k + 2 inside it.
OUTSIDE_TAG = 0
INVALID_TRANSITION_SCORE = -1e4
# Well above the rounding error that a path score can accumulate within a window.
ROUNDING_TOLERANCE = 0.5

# Matches an uncommon symbol, or punctuation dense enough to resemble an address.
SUSPICIOUS_TEXT_PATTERN = re.compile(r"[^\w\s.,]|(?:[.,]\s?\w{1,3}){3}")
PLAIN_WORD_PATTERN = re.compile(r"(?<= )[^\W\d]++ ")
SUSPICIOUS_WORD_FRACTION = 0.1

TRAINING_SAMPLE_BOUND = SampleLimits(10_000, 12_000_000)
TRAINING_WINDOW = 72
LONG_RUN_INTERVAL = 16
WINDOW_CORE = 384
WINDOW_MARGIN = 32
WINDOWS_AT_ONCE = 560


def find_pattern_spans(text: Column) -> Column:
    """Find email addresses, IP addresses, card numbers and international phone numbers, sorted by kind and start.

    Each kind uses leftmost non-overlapping matches. IP octets must not exceed 255, card numbers must have
    13 to 19 digits and pass the Luhn check, and phone numbers must have 9 to 15 digits. An invalid match is
    dropped without trying a shorter one. A null text has no spans.
    """
    return map_texts(text, _match_patterns, SPANS_TYPE)


def _match_patterns(texts: pa.Array) -> pa.Array:
    spans_per_text = []
    for text in texts.to_pylist():
        has_digit = any(digit in text for digit in "0123456789")
        spans_per_text.append(
            [
                (kind, *match.span())
                for kind, pattern in PII_PATTERNS.items()
                if ("@" in text if kind == "email" else has_digit)
                for match in pattern.finditer(text)
                if _is_valid_match(kind, match[0])
            ]
        )
    return pa.array(spans_per_text, SPANS_ARROW_TYPE)


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "email":
        return "@" in match
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    digits = [int(character) for character in match if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


@dataclass(frozen=True)
class SpanTagger:
    """A trained character-level BiLSTM-CRF (Huang et al. 2015). Predicts no spans if ``weights`` is None."""

    kinds: tuple[str, ...]
    weights: Weights | None

    def spans(self, text: Column) -> Column:
        """Return all predicted spans in a text, sorted by start. A null text has no spans.

        The text is split into overlapping windows that are decoded independently. Each character takes its tag
        from the window that gives it a margin of context on both sides. Spans are then extracted from the full
        tag sequence, so a span that crosses a window boundary is neither duplicated nor split.
        """
        return map_texts(text, self._spans, SPANS_TYPE)

    def with_patterns(self, text: Column) -> Column:
        """Return a struct of ``matched`` (from ``find_pattern_spans``) and ``spans`` (matches plus predicted spans).

        The two are combined by ``merge_spans``. A task holds a few megabytes of whole texts, or one longer text.
        """
        return map_texts(
            text, self._with_patterns, f"matched {SPANS_TYPE}, spans {SPANS_TYPE}"
        )

    def _with_patterns(self, texts: pa.Array) -> pa.Array:
        def iter_span_lists(span_lists: pa.Array) -> Iterator[list[Span]]:
            return (
                [tuple(span.values()) for span in spans]
                for spans in span_lists.to_pylist()
            )

        matched = _match_patterns(texts)
        merged = pa.array(
            map(
                merge_spans,
                iter_span_lists(matched),
                iter_span_lists(self._spans(texts)),
            ),
            SPANS_ARROW_TYPE,
        )
        return pa.StructArray.from_arrays([matched, merged], ["matched", "spans"])

    def _spans(self, texts: pa.Array) -> pa.Array:
        code_points, lengths = to_code_points(texts)
        text_starts = np.cumsum(lengths) - lengths
        tags = (
            np.zeros(len(code_points), np.uint8)
            if self.weights is None
            else self._tag(code_points, lengths)
        )

        tagged = np.flatnonzero(tags)
        text_ids = np.searchsorted(text_starts, tagged, side="right") - 1
        kinds = (tags[tagged] - 1) // 2
        run_starts = np.flatnonzero(
            run_start_mask(text_ids, kinds, tagged - np.arange(len(tagged)))
            | (tags[tagged] % 2 == 1)
        )
        span_lengths = np.diff(run_starts, append=len(tagged))
        starts = tagged[run_starts] - text_starts[text_ids[run_starts]]
        fields = [
            pa.array(self.kinds).take(kinds[run_starts]),
            starts,
            starts + span_lengths,
        ]
        spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return split_into_lists(
            spans, np.bincount(text_ids[run_starts], minlength=len(texts))
        )

    def _tag(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        # Align each text to a window core and follow it with a margin of padding, so no window covers two texts.
        padded_lengths = -(-(lengths + WINDOW_MARGIN) // WINDOW_CORE) * WINDOW_CORE
        is_text = np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([lengths, padded_lengths - lengths]).ravel(),
        )
        padded = np.full(len(is_text) + 2 * WINDOW_MARGIN, PAD_SYMBOL, np.uint8)
        padded[WINDOW_MARGIN:-WINDOW_MARGIN][is_text] = classify_characters(
            code_points, _encode_character
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, WINDOW_CORE + 2 * WINDOW_MARGIN
        )[::WINDOW_CORE]

        transitions = _build_transition_matrix(self.weights)
        core_tags = np.zeros((len(windows), WINDOW_CORE), np.uint8)
        # Decoding a few windows takes nearly as long as decoding many, so buffer candidates across batches.
        pending_indices, pending_emissions = [], []
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            emissions = _compute_emissions(
                self.weights, windows[start : start + WINDOWS_AT_ONCE].T
            )
            candidates = _find_candidate_windows(emissions, transitions)
            pending_indices.extend(start + candidates)
            pending_emissions.append(emissions.take(candidates, axis=2))
            is_last = start + WINDOWS_AT_ONCE >= len(windows)
            if len(pending_indices) >= (1 if is_last else WINDOWS_AT_ONCE // 2):
                paths = _viterbi(np.concatenate(pending_emissions, axis=2), transitions)
                core_tags[pending_indices] = paths[WINDOW_MARGIN:-WINDOW_MARGIN].T
                pending_indices, pending_emissions = [], []
        return core_tags.ravel()[is_text]


def _encode_character(character: str) -> int:
    if character.isascii():
        return ord(character)
    return FOREIGN_LETTER if character.isalpha() else FOREIGN_SIGN


def _build_symbol_classes() -> np.ndarray:
    """Classify each symbol as other, letter, digit or whitespace. Unseen symbols fall back on their class embedding."""
    characters = [*map(chr, range(128)), "a", "~"]
    return np.array(
        [
            char.isalpha() + 2 * char.isdigit() + 3 * char.isspace()
            for char in characters
        ]
    )


def _build_transition_matrix(weights: Weights) -> np.ndarray:
    """Return transition scores by ``[previous tag, next tag]``. An inside tag may only continue a span of its kind."""
    tags = np.arange(len(weights["transitions"]))
    allowed = (
        (tags % 2 == 1)
        | (tags == OUTSIDE_TAG)
        | ((tags[:, None] + 1) // 2 == (tags + 1) // 2)
    )
    return np.where(allowed, weights["transitions"], INVALID_TRANSITION_SCORE)


def _compute_emissions(
    weights: Weights, symbols: np.ndarray, trace: list | None = None
) -> np.ndarray:
    """Run both LSTM directions at once over ``symbols[position, window]``; return ``emissions[position, tag, window]``.

    All steps reuse the same few buffers, which stay in the CPU cache. If ``trace`` is given, it receives a copy
    of each step's inputs, gates, previous cell state and tanh of the new cell state.
    """
    (steps, num_windows), recurrent = symbols.shape, weights["recurrent"].copy()
    hidden_size = recurrent.shape[1] // 4
    num_tags = len(weights["output_bias"])
    embedding = np.ascontiguousarray(
        weights["symbols"] + weights["families"][:, _build_symbol_classes()]
    )
    bidirectional_symbols = np.ascontiguousarray(
        np.stack([symbols, symbols[::-1]], axis=1)
    )
    # Sigmoid gates and hidden states are stored doubled. Halving the weights compensates without rounding error.
    recurrent[:, :, :hidden_size] /= 2
    output_weights = weights["output"] / 2

    def allocate_zeros(num_rows: int) -> np.ndarray:
        """Allocate zeros indexed by ``[row, direction, window]``, so any row slice is one aligned block of memory."""
        values = np.frombuffer(
            pa.allocate_buffer(num_rows * 2 * num_windows * recurrent.itemsize),
            recurrent.dtype,
        )
        values[:] = 0
        return values.reshape(num_rows, 2, num_windows)

    # Each direction's input is its previous hidden state, the symbol embedding and a constant 1 for the bias.
    inputs, gates, cell, cell_tanh, logits = map(
        allocate_zeros,
        (recurrent.shape[2], 4 * hidden_size, hidden_size, hidden_size, num_tags),
    )
    inputs[-1] = 1
    (candidate, input_gate, forget_gate, output_gate), sigmoid_gates = (
        np.split(gates, 4),
        gates[hidden_size:],
    )
    hidden = inputs[:hidden_size]
    embedded = inputs[hidden_size:-1]
    inputs_by_dir, gates_by_dir, hidden_by_dir, logits_by_dir = (
        part.swapaxes(0, 1) for part in (inputs, gates, hidden, logits)
    )
    (forward_logits, backward_logits), (one, half) = logits_by_dir, np.array(
        [1, 0.5], recurrent.dtype
    )
    emissions = np.empty((steps, num_tags, num_windows), recurrent.dtype)
    bias = np.repeat(weights["output_bias"], num_windows, axis=1)

    for step, reverse_step in enumerate(reversed(range(steps))):
        embedding.take(bidirectional_symbols[step], axis=1, out=embedded, mode="clip")
        np.matmul(recurrent, inputs_by_dir, out=gates_by_dir)
        # One tanh call activates all four gates, because (tanh(z) + 1) / 2 equals sigmoid(2z).
        np.tanh(gates, out=gates)
        sigmoid_gates += one
        if trace is not None:
            snapshot = [
                np.concatenate([hidden / 2, inputs[hidden_size:]]),
                np.concatenate([candidate, sigmoid_gates / 2]),
                cell.copy(),
            ]
        cell *= forget_gate
        candidate *= input_gate
        cell += candidate
        cell *= half
        np.tanh(cell, out=cell_tanh)
        if trace is not None:
            trace.append(
                tuple(part.swapaxes(0, 1).copy() for part in (*snapshot, cell_tanh))
            )
        np.multiply(output_gate, cell_tanh, out=hidden)
        np.matmul(output_weights, hidden_by_dir, out=logits_by_dir)
        # Whichever direction reaches a position first initialises its emissions from the bias.
        np.add(
            bias if step <= reverse_step else emissions[step],
            forward_logits,
            out=emissions[step],
        )
        np.add(
            bias if step < reverse_step else emissions[reverse_step],
            backward_logits,
            out=emissions[reverse_step],
        )
    return emissions


def _find_candidate_windows(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return indices of windows where a path with a span might beat the all-outside path. Only these need decoding.

    A path's gain over the all-outside path is the sum of the gains of its tagged runs. A run gains at most the best
    emission at each position plus the best transitions into, within and out of it, so one scan bounds all runs.
    """
    span_tags = slice(OUTSIDE_TAG + 1, None)
    relative = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    max_entry = relative[OUTSIDE_TAG, span_tags].max()
    max_within = relative[span_tags, span_tags].max()
    max_exit = relative[span_tags, OUTSIDE_TAG].max()
    gains = emissions[:, span_tags].max(axis=1) - emissions[:, OUTSIDE_TAG]
    for position in range(1, len(gains)):
        gains[position] += np.maximum(gains[position - 1] + max_within, max_entry)
    gains[:-1] += max_exit
    return np.flatnonzero(gains.max(axis=0) > -ROUNDING_TOLERANCE)


def _viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window as ``tags[position, window]``."""
    scores = np.ascontiguousarray(emissions)
    for position in range(1, len(scores)):
        scores[position] += (
            scores[position - 1, :, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = np.empty((len(scores), scores.shape[2]), np.intp)
    tags[-1] = scores[-1].argmax(axis=0)
    for position in range(len(scores) - 2, -1, -1):
        tags[position] = (scores[position] + transitions[:, tags[position + 1]]).argmax(
            axis=0
        )
    return tags


def _tagger_gradient(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> Weights:
    """Compute the gradient of the mean negative log-likelihood by forward-backward and backpropagation through time."""
    trace = []
    emissions = _compute_emissions(weights, symbols, trace)
    inputs, gates, prev_cells, cell_tanhs = map(np.stack, zip(*trace))
    (steps, num_tags, num_windows), hidden_size = (
        emissions.shape,
        weights["output"].shape[2],
    )

    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=float
    )
    exp_transitions = np.exp(_build_transition_matrix(weights), dtype=float)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty((steps, 1, num_windows))
    for position in range(steps):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    exp_emissions /= scales
    for position in range(steps - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            exp_emissions[position] * backward[position]
        )
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], (exp_emissions * backward)[1:], axes=([0, 2], [0, 2])
    )
    observed_transitions = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags**2
    )
    one_hot_tags = tags[:, None] == np.arange(num_tags)[:, None]
    d_emissions = ((forward * backward - one_hot_tags) / num_windows).astype(
        emissions.dtype
    )

    d_logits = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_outputs = weights["output"].mT @ d_logits
    d_gates = np.empty_like(gates)
    d_inputs = np.zeros((steps + 1, *inputs.shape[1:]), inputs.dtype)
    d_cell = 0
    recurrent_transposed = np.ascontiguousarray(weights["recurrent"].mT)
    for step in range(steps - 1, -1, -1):
        candidate, input_gate, forget_gate, output_gate = (
            gates[step].reshape(2, 4, hidden_size, num_windows).transpose(1, 0, 2, 3)
        )
        prev_cell = prev_cells[step]
        cell_tanh = cell_tanhs[step]
        d_hidden = d_outputs[step] + d_inputs[step + 1, :, :hidden_size]
        d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh * cell_tanh)
        d_candidate = d_cell * input_gate
        d_cell = d_cell * forget_gate
        gate_grads = [
            d_candidate * (1 - candidate * candidate),
            d_candidate * candidate * (2 - 2 * input_gate),
            d_cell * prev_cell * (2 - 2 * forget_gate),
            d_hidden * cell_tanh * output_gate * (2 - 2 * output_gate),
        ]
        np.concatenate(gate_grads, axis=1, out=d_gates[step])
        np.matmul(recurrent_transposed, d_gates[step], out=d_inputs[step])

    d_embedded = d_inputs[:-1, 0, hidden_size:-1] + d_inputs[-2::-1, 1, hidden_size:-1]
    d_symbols = np.array(
        [
            np.bincount(symbols.ravel(), row.ravel(), SYMBOLS)
            for row in d_embedded.transpose(1, 0, 2)
        ]
    )
    return {
        "symbols": d_symbols,
        "families": d_symbols @ np.eye(4)[_build_symbol_classes()],
        "recurrent": (d_gates @ inputs.mT).sum(axis=0),
        "output": (d_logits @ (gates[:, :, -hidden_size:] * cell_tanhs).mT).sum(axis=0),
        "output_bias": d_emissions.sum(axis=(0, 2))[:, None],
        "transitions": (
            expected_transitions - observed_transitions.reshape(num_tags, -1)
        )
        / num_windows,
    }


def train_span_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_windows: int = 20_000,
    hidden_size: int = 12,
    steps: int = 400,
    seed: int = 42,
) -> SpanTagger:
    """Train a tagger on ``labelled_df (text, spans)``, in which every span of the given ``kinds`` must be labelled.

    Training windows are sampled around spans, around other digits and symbols, and at random. Half of the span
    windows use a common alternative format, so the tagger generalises to formats missing from the labels. At most
    ``max_windows`` windows, sampled by hash, are collected. Where spans overlap, the longer one takes precedence.
    If there are no labelled spans, the tagger predicts none.
    """
    windows = (
        labelled_df.select(
            make_valid_utf8(coalesce("text", lit(""))).alias("text"), "spans"
        )
        .mapInArrow(
            partial(_generate_training_windows, kinds=tuple(kinds)),
            "symbols array<int>, tags array<int>",
        )
        .withColumn("draw", xxhash64(lit(seed), "symbols", "tags"))
        .orderBy("draw")
        .limit(max_windows)
        .toArrow()
    )
    symbols, tags = (
        lists_to_matrix(windows[name].combine_chunks(), TRAINING_WINDOW)
        for name in ("symbols", "tags")
    )
    if not tags.any():
        return SpanTagger(tuple(kinds), None)

    rng = np.random.default_rng(seed)
    num_tags = 2 * len(kinds) + 1
    embedding_dim = 7
    initial_weights = {
        "symbols": np.zeros((embedding_dim, SYMBOLS)),
        "families": rng.normal(0, 1, (embedding_dim, 4)),
        "recurrent": rng.normal(
            0, 0.2, (2, 4 * hidden_size, hidden_size + embedding_dim + 1)
        ),
        "output": rng.normal(0, 0.2, (2, num_tags, hidden_size)),
        "output_bias": np.zeros((num_tags, 1)),
        "transitions": np.zeros((num_tags, num_tags)),
    }
    # Use a positive forget gate bias so that cells initially tend to retain their state.
    initial_weights["recurrent"][:, 2 * hidden_size : 3 * hidden_size, -1] = 0.75
    initial_weights = {
        name: values.astype(np.float32) for name, values in initial_weights.items()
    }

    # Cell state keeps accumulating over a run of one letter, so train on such runs at the inference window length.
    letter_runs = np.tile(
        np.frombuffer(ascii_lowercase.encode(), np.uint8),
        (WINDOW_CORE + 2 * WINDOW_MARGIN, 1),
    )
    step_counter = itertools.count()

    def compute_gradient(weights: Weights) -> Weights:
        batch_indices = rng.integers(len(symbols), size=48)
        grads = _tagger_gradient(
            weights, symbols[batch_indices].T, tags[batch_indices].T
        )
        if next(step_counter) % LONG_RUN_INTERVAL == 0:
            run_grads = _tagger_gradient(
                weights, letter_runs, np.full(letter_runs.shape, OUTSIDE_TAG)
            )
            grads = {name: grad + run_grads[name] for name, grad in grads.items()}
        return grads

    return SpanTagger(
        tuple(kinds),
        minimise_with_adam(initial_weights, compute_gradient, steps, rate=0.025),
    )


def _generate_training_windows(
    batches: Iterator[pa.RecordBatch], kinds: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    def encode_text(text: str, kind: str | None = None) -> np.ndarray:
        """Encode a text as a two-row array: symbols in row 0 and tags in row 1."""
        symbols = classify_characters(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), _encode_character
        )
        tags = (
            np.zeros(len(text))
            if kind is None
            else 2 * kinds.index(kind) + 1 + (np.arange(len(text)) > 0)
        )
        return np.stack([symbols, tags]).astype(np.int32)

    size = TRAINING_WINDOW
    for batch in batches:
        for text, labels in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            rng = np.random.default_rng(zlib.crc32(text.encode()))
            spans = [
                (span["kind"], span["start"], span["end"])
                for span in labels or []
                if span["kind"] in kinds
            ]
            encoded = encode_text(
                chr(PAD_SYMBOL) * size + text + chr(PAD_SYMBOL) * size
            )
            for kind, start, end in sorted(spans, key=lambda span: span[2] - span[1]):
                encoded[:, size + start : size + end] = encode_text(
                    text[start:end], kind
                )

            def build_window(start: int, end: int, segment: np.ndarray) -> np.ndarray:
                offset = rng.integers(max(1, size - segment.shape[1]))
                parts = [
                    encoded[:, size + start - offset : size + start],
                    segment,
                    encoded[:, size + end : 2 * size + end],
                ]
                return np.hstack(parts)[:, :size]

            # Use unusual text that is not a span as hard negatives, to reduce false positives.
            negatives = [
                match.span()
                for match in re.finditer(r"[0-9]\S*", text)
                if not encoded[1, size + match.start()]
            ]
            suspicious_spans = [
                match.span() for match in SUSPICIOUS_TEXT_PATTERN.finditer(text)
            ]
            negatives += [
                *rng.permutation(suspicious_spans)[:2],
                (rng.integers(len(text) + 1),) * 2,
            ]
            windows = [
                build_window(start, end, encoded[:, size + start : size + end])
                for *_, start, end in spans + negatives
            ]
            for kind, start, end in spans:
                windows.append(
                    build_window(
                        start,
                        end,
                        encode_text(_obfuscate_span(kind, text[start:end], rng), kind),
                    )
                )
            # Add synthetic negatives: repeated words, and words with letters that are rare in the corpus.
            if rng.random() < SUSPICIOUS_WORD_FRACTION and (
                word := PLAIN_WORD_PATTERN.search(text, negatives[-1][0])
            ):
                windows += [
                    encode_text(token[:size] * size)[:, :size]
                    for token in (word[0].strip(), word[0])
                ]
                for suffix in rng.choice(list(ascii_lowercase), (5, 4)):
                    windows.append(
                        build_window(
                            *word.span(),
                            encode_text(f"{word[0].strip()}{''.join(suffix)} "),
                        )
                    )
            yield pa.record_batch(
                [matrix_to_lists(rows) for rows in np.stack(windows, axis=1)],
                ["symbols", "tags"],
            )


def _obfuscate_span(kind: str, span_text: str, rng: np.random.Generator) -> str:
    """Rewrite a PII value in a common alternative format, such as one used to evade filters."""
    digits = re.sub("[^0-9]", "", span_text)
    if kind == "email":
        return span_text.replace("@", rng.choice(["[at]", "(at)", " [at] "]))
    if kind == "ip":
        return span_text.replace(".", rng.choice([".", "[.]"]))
    if kind == "card":
        return rng.choice([" ", "-"]).join(re.findall(".{1,4}", digits))
    if kind == "phone":
        return rng.choice(["({}) {}-{}", "{}-{}-{}"]).format(
            digits[-10:-7], digits[-7:-4], digits[-4:]
        )
    return span_text


def merge_spans(certain: Sequence[Span], further: Sequence[Span]) -> list[Span]:
    """Return the ``certain`` spans plus the parts of ``further`` that do not overlap them, sorted by kind and start."""
    gap_starts, gap_ends = [0], []
    for _, start, end in sorted(certain, key=lambda span: span[1]):
        if start > gap_starts[-1]:
            gap_ends.append(start)
            gap_starts.append(end)
        gap_starts[-1] = max(gap_starts[-1], end)
    gap_ends.append(sys.maxsize)

    merged = list(certain)
    for kind, start, end in further:
        gaps = range(bisect_right(gap_ends, start), bisect_left(gap_starts, end))
        merged += [
            (kind, max(start, gap_starts[gap]), min(end, gap_ends[gap])) for gap in gaps
        ]
    return sorted(
        merged, key=lambda span: ((*PII_KINDS, span[0]).index(span[0]), *span)
    )


def personal_data(
    spark: SparkSession, data_dir: str, limits: SampleLimits = TRAINING_SAMPLE_BOUND
) -> DataFrame:
    """Return each document's pattern match count per kind, a hash of those matches, and all its PII spans.

    The tagger is trained on the pattern matches in a sample capped by ``limits``, in which half the texts have digits.
    """
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = col("text")
    has_digits = reduce(operator.or_, [text.contains(char) for char in "0123456789@"])
    flagged_df = documents_df.select("text", has_digits.alias("has_digits"))
    sample_df = sample_labelled_texts(flagged_df, None, "has_digits", limits)
    tagger = train_span_tagger(sample_df.withColumn("spans", find_pattern_spans(text)))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matched", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return (
        ensure_parallelism(documents_df)
        .select("doc_id", tagger.with_patterns(text).alias("found"))
        .select("doc_id", "found.*")
        .select(
            "doc_id",
            *map(count_matches, PII_KINDS),
            sha2(format_spans(col("matched")), 256).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
        )
    )
