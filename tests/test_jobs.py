"""Tests for job outputs and rerun behaviour. Most jobs are invoked through the CLI."""

import json
import logging
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epiloom.cli import main
from epiloom.functions.weeks import parse_week
from epiloom.models.design import model_features
from epiloom.models.tuning import TuningBudget
from epiloom.plans.feature_runs import (
    FeatureWeek,
    add_chosen_features,
    build_feature_matrix,
    filter_through_week,
)
from epiloom.plans.ingest import land_sources, merge_case_reports, case_report_table
from epiloom.primitives.revisions import get_latest_per_key
from epiloom.queries import features, models, rasters, risk
from epiloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    recorded_plans,
    roc_auc,
    run_sql,
)

TINY_BUDGET = TuningBudget(trials=1, trees=(2, 2), depths=(3, 3), fixed_trees=1)


@pytest.fixture
def run(spark, rough_dir, tmp_path):
    """Return a function that runs a CLI command on the ``rough_dir`` tables and writes to ``tmp_path``."""
    return lambda command: main(
        [*command.split(), "--data", rough_dir, "--output", str(tmp_path)], spark
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_ingest_rerun_overwrites_only_requested_date_range(
    spark, rough_dir, tmp_path, run
):
    run(
        "ingest --first 2023-01-01 --last 2023-02-15 --domains epidemiological socioeconomic"
    )
    manifest = land_sources(
        spark,
        rough_dir,
        str(tmp_path),
        date(2023, 1, 19),
        date(2023, 3, 1),
        ["epidemiological"],
    )
    landed_df = read_table(spark, f"{tmp_path}/*", "case_reports")
    source_df = read_table(spark, rough_dir, "case_reports")
    assert_same_rows(
        landed_df,
        source_df.where(col("onset_date").between("2023-01-01", "2023-03-01")),
    )
    assert (
        manifest.agg(F.sum("row_count")).first()[0]
        == landed_df.where(col("onset_date") >= "2023-01-19").count()
    )
    assert [path.name for path in tmp_path.iterdir()] == ["epidemiological"]
    with pytest.raises(ValueError, match="after its end"):
        run("ingest --first 2023-02-01 --last 2023-01-01")


def test_merged_reports_are_independent_of_batch_order(spark, rough_dir, tmp_path, run):
    reports = read_table(spark, rough_dir, "case_reports")
    for batch_filter in ("revision > 2", "revision = 1", "revision = 2"):
        merge_case_reports(reports.where(batch_filter), str(tmp_path))
    run("merge-reports")
    assert_same_rows(
        case_report_table(spark, str(tmp_path)).read(),
        get_latest_per_key(reports, ["report_id"], "revision"),
    )


def test_invalid_map_features_are_quarantined_with_raw_text(
    spark, rough_dir, run, read
):
    run("vectors")
    valid_df = read("map_features/geometries")
    quarantined_df = read("map_features/quarantine")
    raw_df = read_table(spark, rough_dir, "map_features")
    assert_same_rows(
        quarantined_df.drop("status"), raw_df.join(valid_df, "feature_id", "left_anti")
    )
    assert (
        not quarantined_df.isEmpty()
        and valid_df.where(col("geometry").isNull()).isEmpty()
    )


def test_panel_job_overwrites_output_and_reports_failed_checks_without_raising(
    run, read
):
    run("panel --first 2023-01-02 --last 2023-06-26")
    run("panel --first 2023-01-02 --last 2023-01-09")
    assert read("panel").select("epi_week_start").distinct().count() == 2
    assert not read("reports/completeness").where(col("failed")).isEmpty()


def test_raster_job_rerun_reuses_cached_masks(tmp_path, run, read):
    run("rasters --domains landuse")
    mask_mtimes = get_file_mtimes(tmp_path / "masks")
    statistics = read("statistics/districts").drop("epi_week_start").toArrow()
    run("rasters --domains landuse")
    assert mask_mtimes and get_file_mtimes(tmp_path / "masks") == mask_mtimes
    assert_same_rows(read("statistics/districts").drop("epi_week_start"), statistics)


def test_feature_job_reads_nested_directories_with_partial_schema(
    spark, tiny_dir, tmp_path, read
):
    panel = read_table(spark, tiny_dir, "district_weeks").select(
        "ubigeo", "epi_week_start", "temp_mean_c", "precip_mm", "malaria_cases"
    )
    for folder, predicate in {
        "old": "epi_week_start < '2023-06-01'",
        "new/deep": "epi_week_start >= '2023-06-01'",
    }.items():
        panel.where(predicate).write.parquet(f"{tmp_path}/in/{folder}")
    main(
        f"features --panel {tmp_path}/in --output {tmp_path} --disease malaria --first 2023-01-01".split(),
        spark,
    )
    output_df = read("features")
    input_df = panel.where(col("epi_week_start") >= "2023-01-01")
    assert {"malaria_cases_ma4w", "risk_index"} <= set(
        output_df.columns
    ) and "social_score" not in output_df.columns
    expected_summary = (
        input_df.count(),
        len(output_df.columns),
        input_df.select("ubigeo").distinct().count(),
    )
    assert read("reports/summary").first() == expected_summary
    assert read("reports/completeness").count() == len(output_df.columns)


@pytest.mark.parametrize(
    "command",
    [
        "feature-week --week 2023-W53",
        "publish --week 2024-10",
        "map --week 2024-W60 --model-version v1",
        "map --week 2024-W10 --model-version v1 --min-risk nan",
    ],
)
def test_invalid_parameters_fail_before_writing_output(run, tmp_path, command):
    with pytest.raises(ValueError):
        run(command)
    assert not get_file_mtimes(tmp_path)


def test_map_export_writes_features_and_metadata(run, tmp_path):
    run("map --week 2024-W10 --model-version v9 --min-risk 0.1")
    map_features, (metadata,) = (
        [
            json.loads(line)
            for path in (tmp_path / subdir).glob("part-*")
            for line in path.read_text().splitlines()
        ]
        for subdir in ("features", "metadata")
    )
    assert map_features and all(
        feature["properties"]["risk_score"] >= 0.1 for feature in map_features
    )
    assert (
        metadata.items()
        >= {"week": "2024-W10", "disease": "dengue", "model_version": "v9"}.items()
    )


def test_feature_week_matches_full_history_without_rescanning_panel(spark, rough_dir):
    week = "2024-W05"
    districts = read_table(spark, rough_dir, "districts")
    panel = read_table(spark, rough_dir, "district_weeks")
    is_target_week = col("epi_week_start") == parse_week(week)
    # One series starts in the target week, so it is scored but dropped from the feature matrix as warm-up.
    new_district = panel.where(is_target_week).agg(F.min("ubigeo")).first()[0]
    panel = panel.where((col("ubigeo") != new_district) | is_target_week)
    feature_names = [
        *model_features("malaria"),
        "precip_lag4w",
        "risk_index",
        "moran_local_i",
        "precip_mm_spatial_lag",
    ]

    feature_week = FeatureWeek.build(panel, week, model_features=feature_names)
    history = filter_through_week(panel, week)
    with recorded_plans(spark) as plans:
        matrix = feature_week.matrix(districts).toArrow()
        inputs = feature_week.model_inputs(districts).toArrow()
    assert plans and not any("district_weeks" in plan for plan in plans)
    assert matrix.num_rows < inputs.num_rows
    assert_same_rows(
        matrix, build_feature_matrix(history, districts).where(is_target_week)
    )
    expected_inputs = add_chosen_features(history, feature_names, districts).where(
        is_target_week
    )
    assert_same_rows(inputs, expected_inputs.select(inputs.column_names))


@pytest.mark.parametrize(
    ("query", "options"),
    [(models.weekly_refresh, {"horizons": [4]}), (models.explained_risk_scores, {})],
)
def test_weekly_scores_cover_all_rows_and_predict_outbreaks(
    spark, small_dir, query, options
):
    scores = query(
        spark, small_dir, week="2024-W05", budget=TINY_BUDGET, **options
    ).toPandas()
    outcomes = "FROM {{ outbreak_labels }} WHERE disease = 'dengue' AND epi_week_start = '2024-01-29'"
    outcomes = run_sql(small_dir, outcomes).to_pandas()
    assert sorted(scores.ubigeo) == sorted(outcomes.ubigeo)
    labelled = scores.merge(outcomes, on="ubigeo").dropna(subset="label_t4")
    assert roc_auc(labelled.risk_score, labelled.label_t4) > 0.65
    assert (scores.alert_level.isna() == (scores.risk_score < 0.4)).all()


def test_trained_model_scores_are_appended_to_feed_and_appear_on_risk_map(
    spark, tiny_dir, tmp_path
):
    data_dir = tmp_path / "data"
    feed_dir = tmp_path / "data" / "risk_scores.parquet"
    feed_dir.mkdir(parents=True)
    for table, folder in {
        "district_weeks": data_dir,
        "districts": data_dir,
        "risk_scores": feed_dir,
    }.items():
        shutil.copy(f"{tiny_dir}/{table}.parquet", folder)
    config = tmp_path / "settings.toml"
    config.write_text("""diseases = ["dengue"]
        horizons_weeks = [4]
        folds = 2
        budget = {trials = 1, trees = [2, 2], depths = [3, 3], fixed_trees = 1}""")
    score_cmd = f"score --output {data_dir} --week 2024-W10"
    for command in (
        "train",
        "train --target cases_tH --features {disease}_cases_ma4w ndvi_mean",
        score_cmd,
        score_cmd,
    ):
        main(
            f"{command} --data {data_dir} --models-dir {tmp_path}/models --config {config}".split(),
            spark,
        )

    (run,) = (
        read_table(spark, f"{tmp_path}/models", "model_runs")
        .where(col("task") == "classification")
        .collect()
    )
    scores = read_table(spark, str(data_dir), "risk_scores").where(
        col("run_id") == run.run_id
    )
    latest_scores = get_latest_per_key(scores, ["ubigeo"], "revision")
    row_count = (
        read_table(spark, tiny_dir, "district_weeks")
        .where(col("epi_week_start") == "2024-03-04")
        .count()
    )
    assert (
        scores.dropna().select("ubigeo", "revision").distinct().count() == 2 * row_count
    )
    expected_scores = latest_scores.select("ubigeo", col("risk_score").alias("own"))
    map_rows = (
        risk.risk_map(spark, str(data_dir)).join(expected_scores, "ubigeo").collect()
    )
    assert map_rows and all(row.risk_score == row.own for row in map_rows)
    assert all(
        len(row.top_drivers) == 3
        and set(row.top_drivers) < set(model_features("dengue"))
        for row in map_rows
    )
