"""Streaming data quality monitoring for station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from epiloom.domain import CLIMATE_COLUMNS, PHYSICAL_RANGES
from epiloom.functions.numeric import sum_columns, nan_to_null, is_out_of_range
from epiloom.functions.weeks import parse_date_prefix, week_start
from epiloom.runtime import materialise
from epiloom.sources.keyed_table import DAYS_PER_BUCKET, IDS_PER_BUCKET, KeyedTable
from epiloom.streaming.running import start_foreach_batch

_REPORT_KEY = ["station_id", "received_week"]
_REPORT_SCHEMA = """
    station_id bigint, received_week date, readings bigint, bad_dates bigint, missing_values bigint,
    range_violations bigint"""


def check_readings(readings: DataFrame) -> DataFrame:
    """Count the unparseable dates, missing values and out-of-range values in each distinct reading.

    Deduplication runs as an aggregation, so duplicates are reduced to one row per task before the shuffle.
    """
    quality_checks = {
        "bad_dates": [parse_date_prefix(col("observed")).isNull()],
        "missing_values": [nan_to_null(name).isNull() for name in CLIMATE_COLUMNS],
        "range_violations": [
            is_out_of_range(col(name), *PHYSICAL_RANGES[name])
            for name in CLIMATE_COLUMNS
        ],
    }
    return readings.select(
        "reading_id",
        "station_id",
        week_start(to_date("received_at")).alias("received_week"),
        lit(1).alias("readings"),
        *[
            sum_columns(check.cast("int") for check in checks).alias(name)
            for name, checks in quality_checks.items()
        ],
    ).dropDuplicates(["reading_id"])


def aggregate_quality_counts(quality_counts: DataFrame) -> DataFrame:
    """Sum per-reading quality counts, or existing totals, by station and received week."""
    totals = [
        F.sum(name).alias(name)
        for name in ("readings", "bad_dates", "missing_values", "range_violations")
    ]
    return quality_counts.groupBy(*_REPORT_KEY).agg(*totals)


def station_report_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by ``start_station_quality``, with one row per station and received week."""
    date_bucket = unix_date("received_week") / DAYS_PER_BUCKET
    return KeyedTable(
        spark, f"{folder}/report", _REPORT_SCHEMA, _REPORT_KEY, date_bucket
    )


def start_station_quality(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Add each reading's quality counts to ``station_report_table`` exactly once, however late its duplicates arrive.

    Each batch reads the previous version of the seen IDs and the report, so it is safe to replay after a restart.
    """
    spark = readings.sparkSession
    id_bucket = col("reading_id") / IDS_PER_BUCKET
    seen_ids = KeyedTable(
        spark, f"{folder}/seen", "reading_id bigint", ["reading_id"], id_bucket
    )
    report = station_report_table(spark, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = materialise(check_readings(batch_df))
        new_counts = materialise(
            counts.join(
                seen_ids.read(before=batch_id, matching=counts),
                "reading_id",
                "left_anti",
            )
        )
        previous_totals = report.read(before=batch_id, matching=new_counts)
        report.upsert(
            aggregate_quality_counts(
                new_counts.drop("reading_id").unionByName(previous_totals)
            ),
            batch_id,
        )
        seen_ids.upsert(new_counts, batch_id)

    return start_foreach_batch(readings, merge_batch, folder, every)
