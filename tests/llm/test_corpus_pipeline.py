"""Tests that each pipeline stage is applied and handles edge-case rows and empty input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, encode_pieces, run
from tests.llm import plain
from tests.llm.conftest import DOCUMENT_SCHEMA, generate_text
from tests.support import make_df


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a test corpus and return its directory.

    IDs below 40 are clean. The rest are low-quality texts, a duplicate of document 0 that differs
    only in whitespace, a near duplicate of document 1, and a short text.
    """
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    clean = [generate_text(seed, 3000 if seed == 1 else 300) for seed in range(40)]
    low_quality = [generate_text(seed).replace(" ", " ### ") for seed in range(40, 50)]
    texts = [
        *clean,
        *low_quality,
        clean[0].replace(" ", "", 5),
        clean[1].upper() + " more",
        "too short",
    ]
    assert (plain.simhash(texts[51]) ^ plain.simhash(texts[1])).bit_count() <= 2
    rows = [
        (n, text, "en", "books" if n < 10 or n >= 50 else "web")
        for n, text in enumerate(texts)
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n < 40)) for n in range(0, 50, 2)]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, corpus_dir):
    rows = run(spark, corpus_dir).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert (
        set(range(10)) < set(doc_counts) < set(range(40))
        and max(doc_counts.values()) == 2
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )
    sources = [row.source for row in sorted(rows, key=lambda row: row.stream_order)]
    assert len({row.stream_order for row in rows}) == len(rows) and sources != sorted(
        sources
    )
    book_tokens = sum(row.n_tokens for row in rows if row.source == "books")
    assert book_tokens / sum(row.n_tokens for row in rows) == pytest.approx(
        5 / 7, abs=0.06
    )


@pytest.mark.parametrize("stage", [STAGES[0][1], STAGES[-1][1]])
def test_first_and_last_stages_handle_edge_case_and_empty_input(
    spark, corpus_dir, odd_documents, no_documents, stage
):
    result = stage(spark, odd_documents, corpus_dir).toArrow()
    assert result.num_rows and (
        result.column_names == odd_documents.columns
        or "token_ids" in result.column_names
    )
    assert stage(spark, no_documents, corpus_dir).collect() == []


def test_stream_order_handles_filename_padding_overflow_and_in_memory_input(
    spark, corpus_dir, tmp_path
):
    def get_ordered_ids(docs):
        return [
            row.doc_id
            for row in sorted(
                encode_pieces(spark, docs, corpus_dir).collect(), key=lambda row: row[3]
            )
        ]

    df = make_df(
        spark, DOCUMENT_SCHEMA, [(doc_id, "text", "en", "web") for doc_id in range(8)]
    )
    for i, (partition_id, file_id) in enumerate(
        [(10_001, 0), (99_999, 999), (99_999, 1000), (100_000, 0)]
    ):
        pq.write_table(
            df.toArrow().slice(2 * i, 2),
            tmp_path / f"part-{partition_id}-c7-ab-c{file_id:03d}.snappy.parquet",
        )
    assert get_ordered_ids(spark.read.parquet(str(tmp_path))) == list(range(8))
    assert get_ordered_ids(df.orderBy(df.doc_id.desc())) == list(range(8))[::-1]


def test_empty_corpus_produces_empty_stream(spark, no_documents, no_labels, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    no_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert run(spark, str(tmp_path)).collect() == []
