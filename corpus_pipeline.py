"""Build a tokenised training stream from raw documents: filter, deduplicate (exact and near), mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents.parquet`` and
``labels.parquet``. Every stage except the last returns rows of ``docs`` with all input columns, whatever their names.
All stages treat null text as empty, never truncate text, and return an empty DataFrame for empty input.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
)

from epiloom.llm.dedup import drop_exact_copies, drop_near_copies
from epiloom.llm.mixing import mix_documents, assign_schedules_round_robin
from epiloom.llm.pieces import PieceTokenizer
from epiloom.llm.quality import learn_decision_list, text_statistics
from epiloom.runtime import new_work_dir, ensure_parallelism

# Matches Spark part file names. Both numbers can exceed their zero padding, so lexicographic order is unreliable.
PART_FILE_PATTERN = r"\Apart-([0-9]+)-.*[-.]c([0-9]+)\."


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rule or the rules learnt from quality labels, including null and empty text.

    Duplicate rows are either all kept or all dropped.
    """
    rules = learn_decision_list(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return ensure_parallelism(docs).filter(
        rules.rejection(text_statistics(col("text"))).isNull()
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHashes within Hamming distance 2."""
    return drop_near_copies(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and return rows in training order."""
    return mix_documents(
        docs, assign_schedules_round_robin(docs), share=1.0, max_epochs=3
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as piece ids verified by decoding. Null or empty text yields no ids.

    Spark does not guarantee file read order. Sorting by ``stream_order`` restores the write order of the mix: it
    holds the partition and file numbers parsed from the file name, and the row index within that file. Input that
    is not file-backed keeps its current order.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        sort_keys = spark_partition_id(), lit(0), monotonically_increasing_id()
    else:
        file_numbers = [
            regexp_extract(
                file_metadata["file_name"], PART_FILE_PATTERN, group
            ).try_cast("long")
            for group in (1, 2)
        ]
        sort_keys = *file_numbers, file_metadata["row_index"]
    stream_order = (
        struct(*sort_keys)
        .cast("struct<part: long, file: long, row: long>")
        .alias("stream_order")
    )
    input_df = ensure_parallelism(
        docs.select("doc_id", "lang", "source", stream_order, "text")
    )
    return PieceTokenizer().encode_documents(input_df, keep=input_df.columns[:-1])


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each result to the shared work directory for the next stage to read."""
    work_dir = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
