"""Brute-force reference implementations of the text operators in plain Python."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import xxhash


def hash_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def simhash(text: str | None, width: int = 3) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def hamming_components(values: set[int], radius: int) -> dict[int, int]:
    """Map each value to the minimum of its connected component, linking values within Hamming distance ``radius``."""
    component_ids = {}
    for root in sorted(values):
        stack = [root]
        while stack:
            if (value := stack.pop()) not in component_ids:
                component_ids[value] = root
                stack += [
                    other for other in values if (value ^ other).bit_count() <= radius
                ]
    return component_ids


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        products = [
            digit * (1 + i % 2) for i, digit in enumerate(reversed(get_digits(match)))
        ]
        return sum(product // 10 + product % 10 for product in products) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(get_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def subsequence_similarity(
    word_a: str, word_b: str, decay: float, max_gap: int
) -> float:
    """Compute the normalised length-3 subsequence kernel, padding both ends of each word with a boundary marker."""

    def get_subsequences(word: str) -> list[tuple[str, int]]:
        triples = combinations(enumerate(f" {word} "), 3)
        return [
            (a + b + c, k - i - 2)
            for (i, a), (_, b), (k, c) in triples
            if k - i - 2 <= max_gap
        ]

    def kernel(left: str, right: str) -> float:
        return sum(
            decay ** (g + h)
            for u, g in get_subsequences(left)
            for v, h in get_subsequences(right)
            if u == v
        )

    return kernel(word_a, word_b) / math.sqrt(
        kernel(word_a, word_a) * kernel(word_b, word_b)
    )


class NgramModel:
    """Dictionary-based n-gram model with interpolated absolute discounting. The BOS and EOS tokens are 0 and 1."""

    def __init__(self, texts: list[str | None], order: int = 3, discount: float = 0.75):
        self.order = order
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            tokens = (0, *split_lowercase_words(text), 1)
            for i in range(1, len(tokens)):
                for start in range(max(0, i - order + 1), i + 1):
                    self.after[tokens[start:i]][tokens[i]] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        self.freed = {
            context: sum(min(n, discount) for n in counts.values())
            for context, counts in self.after.items()
        }

    def probability(self, context: tuple, token: str | int) -> float:
        if not context:
            return (self.after[()][token] + 0.1) / (
                self.totals[()] + 0.1 * (len(self.after[()]) + 1)
            )
        lower_order_prob = self.probability(context[1:], token)
        if context not in self.after:
            return lower_order_prob
        discounted_count = max(self.after[context][token] - self.discount, 0)
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary token count, and the unigram and full-model log10 probabilities."""
        tokens = (0, *split_lowercase_words(text), 1)
        contexts = [
            tokens[max(0, i - self.order + 1) : i] for i in range(1, len(tokens))
        ]
        return (
            len(tokens) - 1,
            sum(self.after[()][token] > 0 for token in tokens[1:]),
            sum(math.log10(self.probability((), token)) for token in tokens[1:]),
            sum(
                math.log10(self.probability(*pair))
                for pair in zip(contexts, tokens[1:])
            ),
        )


def compute_mix_targets(
    sizes: dict[str | None, int],
    weights: dict[str | None, float],
    budget_ratio: float = 1.0,
) -> dict:
    """Allocate the word budget by weight, capping each source at 3x its size and redistributing the excess."""
    capped_targets = {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped
