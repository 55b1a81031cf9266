import shutil
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when, year

from epiloom.primitives.reductions import compute_table_fingerprint
from epiloom.queries import features, risk
from epiloom.runtime import CHECKPOINT_DIR_KEY, materialise, new_work_dir
from epiloom.sources.storage import overwrite_week_partition, replace_where
from epiloom.sources.tables import read_table_stream, read_parquet_recursive, read_table
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    make_weekly_series,
    make_df,
    week,
)

PAIR_SCHEMA = "id int, value string"


def inject_failure(df):
    """Return a DataFrame that raises an error when a non-null value is evaluated."""
    value = col("value")
    return df.repartition(2).withColumn(
        "value", when(value.isNull(), value).otherwise(raise_error("stopped"))
    )


def test_intermediate_data_uses_shared_checkpoint_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert materialise(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert new_work_dir(spark, "x").startswith(shared_dir) and new_work_dir(
        spark, "x"
    ) != new_work_dir(spark, "x")


def test_cluster_session_does_not_fall_back_to_local_dir():
    # Stub a cluster session with no shared checkpoint directory configured.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_work_dir(session, "x")


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    tables = [
        [(1, None), (2, 2)],
        [(2, 2), (1, None)],
        [(None, 1), (2, 2)],
        [(1, None), (2, 2), (2, 2)],
        [],
    ]
    fingerprints = [
        compute_table_fingerprint(make_df(spark, "a int, b int", rows))
        for rows in tables
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


@pytest.mark.parametrize("layout", ["nested", "partitioned", "mixed"])
def test_query_results_are_independent_of_storage_layout(
    spark, tiny_dir, tmp_path, layout
):
    is_recent = col("epi_week_start") >= "2024-03-01"
    flat_dir = f"{tmp_path}/flat"
    layout_dir = f"{tmp_path}/tree"
    for name in ("district_weeks", "risk_scores"):
        df = read_table(spark, tiny_dir, name).filter(year("epi_week_start") == 2024)
        path = f"{layout_dir}/{name}.parquet"
        df.write.parquet(f"{flat_dir}/{name}.parquet")
        df.filter(~is_recent).write.parquet(
            path, partitionBy=None if layout == "nested" else "epi_week_start"
        )
        if layout == "partitioned":
            df.filter(is_recent).write.parquet(path, "append", "epi_week_start")
        else:
            df.filter(is_recent).write.parquet(f"{path}/late/delivery")
    for data_dir in (flat_dir, layout_dir):
        shutil.copy(f"{tiny_dir}/districts.parquet", data_dir)
    for query in (
        risk.active_alerts,
        features.climate_features,
        features.single_disease_feature_run,
    ):
        expected = query(spark, flat_dir).toArrow()
        assert expected.num_rows
        assert_same_rows(
            query(spark, layout_dir).select(*expected.column_names), expected
        )


def test_partitioned_reads_support_pruning_leading_zeros_and_streaming(
    spark, tiny_dir, tmp_path
):
    scores_df = read_table(spark, tiny_dir, "risk_scores").filter(
        col("epi_week_start") >= "2024-03-11"
    )
    path = f"{tmp_path}/risk_scores.parquet"
    scores_df.write.parquet(path, partitionBy=["epi_week_start", "ubigeo"])
    week_df = read_table(spark, str(tmp_path), "risk_scores").filter(
        col("epi_week_start") == "2024-03-18"
    )
    assert "PartitionFilters: [isnotnull(epi_week_start" in get_physical_plan(week_df)
    assert_same_rows(
        read_parquet_recursive(spark, path).select(*scores_df.columns), scores_df
    )

    writer = read_table_stream(spark, path, "risk_scores").writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/followed").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/followed"), scores_df)


def test_stream_reads_any_column_from_partition_path(spark, tmp_path):
    notes = ["a b+c", "50% / 100%25", "x=y: #1?", None]
    rows = [
        {
            "report_id": n,
            "revision": 1,
            "cases": n or None,
            "received_at": datetime(2024, 1, 2, n, 4),
            "note": note,
        }
        for n, note in enumerate(notes)
    ]
    reports_df = make_df(spark, "case_reports", rows)
    path = f"{tmp_path}/case_reports.parquet"
    reports_df.write.parquet(path, partitionBy=["note", "cases", "received_at"])
    writer = read_table_stream(spark, path, "case_reports").writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/followed").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/followed"), reports_df)
    assert_same_rows(read_table(spark, str(tmp_path), "case_reports"), reports_df)


def test_read_table_rejects_missing_key_column(spark, tiny_dir, tmp_path):
    panel_df = read_table(spark, tiny_dir, "district_weeks")
    panel_df.drop("epi_week_start").write.parquet(f"{tmp_path}/district_weeks.parquet")
    with pytest.raises(ValueError, match="epi_week_start"):
        read_table(spark, str(tmp_path), "district_weeks")


def test_overwrite_week_partition_replaces_or_clears_only_target_week(spark, tmp_path):
    old_df = make_weekly_series(spark, value=[1, 2])
    new_df = make_weekly_series(spark, value=[10, 20])
    overwrite_week_partition(old_df, str(tmp_path), week(0))
    original_mtimes = get_file_mtimes(tmp_path / f"epi_week_start={week(0)}")
    for df in (old_df, new_df, new_df):
        stored_df = overwrite_week_partition(df, str(tmp_path), week(1))
    with pytest.raises(Exception, match="stopped"):
        overwrite_week_partition(inject_failure(old_df), str(tmp_path), week(1))
    assert sorted(row.value for row in stored_df.collect()) == [1, 20]
    assert [
        row.value
        for row in overwrite_week_partition(
            new_df.limit(0), str(tmp_path), week(1)
        ).collect()
    ] == [1]
    assert get_file_mtimes(tmp_path / f"epi_week_start={week(0)}") == original_mtimes


def test_replace_where_preserves_unmatched_rows_and_clears_stale_partitions(
    spark, tmp_path
):
    predicate = col("id") >= 2
    old_rows = [
        (0, "apart"),
        (1, "shared"),
        (2, "shared"),
        (3, "stale"),
        (4, None),
        (None, "shared"),
    ]
    replace_where(
        make_df(spark, PAIR_SCHEMA, old_rows), f"{tmp_path}/t", ["value"], predicate
    )
    original_mtimes = get_file_mtimes(tmp_path / "t" / "value=apart")
    new_df = make_df(spark, PAIR_SCHEMA, [(5, "shared"), (6, "new")])
    for _ in range(2):
        stored_df = replace_where(new_df, f"{tmp_path}/t", ["value"], predicate)
    expected = [
        (0, "apart"),
        (1, "shared"),
        (5, "shared"),
        (6, "new"),
        (None, "shared"),
    ]
    assert sorted(stored_df.collect(), key=str) == expected
    assert get_file_mtimes(tmp_path / "t" / "value=apart") == original_mtimes
