"""Incrementally update weekly case counts from notifications, revisions and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from epiloom.plans.ledgers import CaseLedger
from epiloom.streaming.running import start_foreach_batch

_COUNTED_COLUMNS = (
    "report_id",
    "revision",
    "ubigeo",
    "disease",
    "classification",
    "onset_date",
    "cases",
)


def start_case_counts(
    reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly case counts using a ledger of each report's contribution, which higher revisions replace.

    The ledger has one row per report, so it is stored as a table and joined, avoiding per-key state access in Python.
    Each batch reads the previous version of the ledger and counts, so it is safe to replay if interrupted between
    the two writes.
    """
    ledger = CaseLedger(reports.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.merge(batch_df, version=batch_id, base=batch_id - 1)

    return start_foreach_batch(
        reports.select(*_COUNTED_COLUMNS), merge_batch, folder, every
    )


def read_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the case counts for weeks that still have at least one contributing report."""
    return CaseLedger(spark, folder).counts.read().filter(col("reports") > 0)
