"""Idempotent Parquet writes and file helpers for any Hadoop-compatible file system."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit
from pyspark.sql.types import StructType

from epiloom.domain import WEEK_COL
from epiloom.runtime import materialise, new_work_dir

# Spark's directory name for a null partition value, and the marker file it adds when a write completes.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER = "_SUCCESS"
# Writer option that enables the success marker, which some clusters disable.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Matches the non-hidden file names that Spark reads as data.
VISIBLE_FILES_GLOB = "[^_.]*"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. The path may be a glob pattern."""
    return bool(_glob_status(spark, path))


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or ``None`` if there is no match."""
    matches = _glob_status(spark, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file without starting a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so it can be used as a commit marker."""
    parent, _, name = path.rpartition("/")
    (fs, temp_path), (_, final_path) = _get_fs_and_path(
        spark, f"{parent}/_{name}.draft"
    ), _get_fs_and_path(spark, path)
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, final_path):
        raise OSError(f"Could not write {path}; is another run at work there?")


def find_missing_columns(
    spark: SparkSession, path: str, required_cols: set[str]
) -> set[str]:
    """Return the required columns that are neither in the first Parquet file under a path nor partition columns.

    Reads a single footer and does not start a Spark job.
    """
    dir_names = []
    while matches := _glob_status(spark, path):
        first_path = matches[0].getPath()
        if matches[0].isFile():
            reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
            schema = (
                reader.readFooter(spark._jsc.hadoopConfiguration(), first_path)
                .getFileMetaData()
                .getSchema()
            )
            partition_cols = {
                name.partition("=")[0] for name in dir_names[1:] if "=" in name
            }
            return {
                name
                for name in required_cols - partition_cols
                if not schema.containsField(name)
            }
        dir_names.append(first_path.getName())
        path = f"{first_path}/{VISIBLE_FILES_GLOB}"
    return set()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def list_completed_dirs(
    spark: SparkSession, parent: str, pattern: str = "*"
) -> list[str]:
    """List the names of directories directly under ``parent`` that match a pattern and have a ``_SUCCESS`` marker."""
    markers = _glob_status(spark, f"{parent}/{pattern}/{_SUCCESS_MARKER}")
    return [marker.getPath().getParent().getName() for marker in markers]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty placeholder for a table that has not been written yet. Spark optimises away joins with it."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_df_from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as settings or metrics. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [record.get(name) for record in records] for name in struct_type.names
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire table and read it back, preserving column order.

    Rebalancing compacts a small partition into one file and splits a large one across many tasks.
    """
    writer = (
        rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else rows.write
    )
    writer.option(SUCCESS_MARKER_KEY, True).option(
        "partitionOverwriteMode", "static"
    ).mode("overwrite").parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def work_table(rows: DataFrame) -> DataFrame:
    """Like ``materialise``, but write Parquet so later reads of a wide table can prune columns and push down filters."""
    return overwrite_table(rows, new_work_dir(rows.sparkSession, "work"))


def overwrite_week_partition(rows: DataFrame, path: str, week_start: date) -> DataFrame:
    """Overwrite the partition for ``week_start`` (a Monday) with that week's ``rows``, and return the full table.

    Other weeks are neither read nor written. The new files are committed only once they are complete.
    """
    week_df = materialise(rows.filter(col(WEEK_COL) == week_start))
    if week_df.isEmpty():
        week_df.drop(WEEK_COL).write.mode("overwrite").parquet(
            f"{path}/{WEEK_COL}={week_start}"
        )
    else:
        writer = week_df.hint("rebalance", WEEK_COL).write.partitionBy(WEEK_COL)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            path
        )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_where(
    rows: DataFrame, path: str, partition_by: Sequence[str], predicate: Column
) -> DataFrame:
    """Replace the existing rows that match ``predicate`` with ``rows``, and return the full table.

    Only partitions with inserted or deleted rows are rewritten. Their names are collected to the driver, so partition
    by dates and low-cardinality values that need no path escaping.
    """
    if not exists(rows.sparkSession, path):
        return overwrite_table(rows, path, partition_by)

    partition_values = [
        coalesce(col(name).cast("string"), lit(NULL_PARTITION)) for name in partition_by
    ]
    partition_path = format_string(
        "/".join(f"{name}=%s" for name in partition_by), *partition_values
    )

    def collect_partitions(df: DataFrame) -> set[str]:
        return {
            name
            for (name,) in df.select(*partition_by)
            .distinct()
            .select(partition_path)
            .collect()
        }

    existing = (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
    rows = materialise(rows)
    incoming_partitions = collect_partitions(rows)
    changed_partitions = incoming_partitions | collect_partitions(
        existing.filter(predicate)
    )
    retained = materialise(
        existing.filter(
            partition_path.isin(sorted(changed_partitions))
            & ~predicate.eqNullSafe(True)
        )
    )
    writer = (
        rows.unionByName(retained)
        .hint("rebalance", *partition_by)
        .write.partitionBy(*partition_by)
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    for empty_partition in (
        changed_partitions - incoming_partitions - collect_partitions(retained)
    ):
        rows.drop(*partition_by).limit(0).write.mode("overwrite").parquet(
            f"{path}/{empty_partition}"
        )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` objects for a path or glob pattern, using the same syntax as Spark readers."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
