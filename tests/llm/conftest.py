import random

import pytest

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# All texts here are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two",
    "ONE\ttwo\nthree ",
    "Ünï ÜNÏ ünï joined too \x1c \x85 梦 😀 nul\x00here",
    "12345 !!! ...",
    "line\nline\n\n \nline \nline",
    "a b c d e f g h " * 3 + "tail",
    "x" * 30_000,
    " ".join(f"w{i % 997}" for i in range(40_000)),
]


def generate_text(
    seed: int,
    num_words: int = 60,
    syllables: str = "ba be bi bo ka ke ki ko la le li lo na ne ni no",
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    ]
    return " ".join(words)


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case rows: nulls in every column, empty and very long texts, a duplicate row, and one ID with two texts."""
    rows = [(10 + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (1, generate_text(1), None, None)
    same_id_rows = [
        (2, generate_text(2), "de", "books"),
        (2, generate_text(3, 70), "de", "web"),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text(4), "en", "web"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The edge-case rows, with extra columns whose names collide with the operators' internal columns."""
    colliding_cols = "key row size hash digest label weight score kept fingerprint count text_hash positions spans".split()
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *[f"{name} string" for name in colliding_cols]]
    )
    return (
        make_df(spark, schema, [(*row, *colliding_cols) for row in odd_rows])
        .repartition(3)
        .cache()
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_df(spark, DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def no_labels(spark):
    return make_df(spark, "doc_id long, quality int, toxic int", [])
