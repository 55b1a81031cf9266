"""Helpers for comparing DataFrames and building small test datasets."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.queries.statements import expand_sql_includes
from epiloom.sources.tables import SCHEMAS

NAN = math.nan
FIRST_MONDAY = date(2023, 1, 2)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``source_dir``, expanding any ``{{ name }}`` includes."""
    sql = expand_sql_includes(sql)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = f"{source_dir}/{table}.parquet"
            if table in sql and os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE TABLE {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in different rows"
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(actual_col.type) and pa.types.is_floating(
            actual_col.type.value_type
        ):
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if pa.types.is_floating(actual_col.type):
            actual_col, expected_col = (
                values.cast(pa.float64()).to_numpy()
                for values in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, first in {mismatches[0]}"


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts (missing fields are null). ``schema`` is DDL or a source table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def week(offset: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=offset)


def make_weekly_series(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a weekly time series of the given measures for one district, in reverse chronological order."""
    fields = [
        f"{name} {'bigint' if name.endswith(('cases', 'population')) else 'double'}"
        for name in columns
    ]
    rows = [
        ("010101", week(i), *values) for i, values in enumerate(zip(*columns.values()))
    ]
    return make_df(
        spark, ", ".join(["ubigeo string", "epi_week_start date", *fields]), rows[::-1]
    )


def column(
    df: DataFrame, name: str, order: Sequence[str] = ("ubigeo", "epi_week_start")
) -> list:
    return [row[name] for row in df.orderBy(*order).collect()]


def make_box(west: float, south: float, east: float, north: float) -> list[dict]:
    """Build a closed rectangular ring from the given bounds."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return [{"x": float(x), "y": float(y)} for x, y in corners]


def make_district(
    code: str, *polygons: list, srid: int = 32718, region: str = "coast"
) -> dict:
    """Build a district from polygons (lists of rings). The centroid is the mean vertex of the first exterior ring."""
    vertices = polygons[0][0][:-1]
    return {
        "ubigeo": code,
        "district_name": f"District {code}",
        "region": region,
        "centroid_x_m": sum(point["x"] for point in vertices) / len(vertices),
        "centroid_y_m": sum(point["y"] for point in vertices) / len(vertices),
        "srid": srid,
        "geometry": list(polygons),
    }


def make_district_grid(
    spark: SparkSession, columns: int, rows: int, side: float = 1000.0
) -> DataFrame:
    """Build a grid of square districts, numbered in row-major order from the origin."""
    squares = [
        make_box(x * side, y * side, (x + 1) * side, (y + 1) * side)
        for y in range(rows)
        for x in range(columns)
    ]
    return make_df(
        spark,
        "districts",
        [make_district(f"{i:06d}", [ring]) for i, ring in enumerate(squares)],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit, of all physical plans run in the block, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_latest_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def plain_shuffles(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables, and disable AQE so it cannot mitigate skew."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            yield


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (labels == 0).sum()
    )
