"""Tests for the sequence model, local regression and habitat suitability."""

import tracemalloc
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from epiloom.functions.geometry import GEOMETRY_TYPE
from epiloom.models.boosting import TreeSettings
from epiloom.models.convolution import CausalNetwork
from epiloom.models.habitat import (
    COVARIATES,
    build_habitat_cells,
    predict_suitability,
    evaluate_suitability,
)
from epiloom.models.local_regression import fit_local_regressions
from epiloom.models.sequence import _gradient_sums, forecast_case_series
from epiloom.operators.raster.rasterise import district_grid_cells
from epiloom.primitives.arrays import matrix_to_lists, split_into_lists
from epiloom.queries import models, spatial
from epiloom.runtime import materialise
from epiloom.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    make_district_grid,
    roc_auc,
    setting,
    make_df,
    week,
)
from tests.test_rasters import cut, make_header

SMALL_TREE_SETTINGS = TreeSettings(
    n_estimators=4, max_depth=4, learning_rate=0.5, subsample=1.0, colsample=1.0
)


def test_network_gradient_matches_finite_differences_and_predictions_are_causal():
    rng = np.random.default_rng(9)
    network = CausalNetwork(3, 2, channels=4, dilations=(1, 2, 16))
    weights = rng.normal(0, 0.4, len(network.initial_weights(0)))
    inputs = rng.normal(size=(2, 9, 3))
    targets = rng.normal(size=(2, 9, 2))
    quantiles = np.array([0.1, 0.5])
    targets[0, 4:] = NAN

    def pinball_loss(trial_weights):
        errors = targets - network.predict(trial_weights, inputs)
        return np.nanmean(np.maximum(quantiles * errors, (quantiles - 1) * errors))

    expected = [
        (pinball_loss(weights + step) - pinball_loss(weights - step)) / 2e-7
        for step in np.eye(len(weights)) * 1e-7
    ]
    np.testing.assert_allclose(
        network.pinball_gradient(weights, inputs, targets, quantiles),
        expected,
        atol=1e-7,
    )
    np.testing.assert_allclose(
        network.predict(weights, inputs)[:, :5], network.predict(weights, inputs[:, :5])
    )


def test_sequence_forecast_beats_naive_baseline_on_held_out_months(spark, small_dir):
    skills = models.sequence_forecast_skill(spark, small_dir).collect()
    assert {skill.horizon_weeks for skill in skills} == {4, 8, 12}
    for skill in skills:
        assert skill.crps < skill.mae < 0.8 * skill.naive_mae
        assert 0.65 < skill.coverage < 0.92


def test_sequence_forecasts_are_ordered_finite_and_independent_of_partition_count(
    spark, rough_dir
):
    def forecast(num_partitions):
        with setting(spark, "spark.sql.shuffle.partitions", num_partitions):
            with setting(
                spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
            ):
                return forecast_case_series(
                    read_table(spark, rough_dir, "district_weeks"), passes=3
                ).toArrow()

    assert_same_rows(forecasts := forecast("4"), forecast("32"), tolerance=1e-3)
    bounds = (
        forecasts.select(["cases_lower", "expected_cases", "cases_upper"])
        .to_pandas()
        .to_numpy()
    )
    assert (
        np.isfinite(bounds).all()
        and (np.diff(bounds, prepend=0) >= 0).all()
        and (bounds[:, 0] < bounds[:, 2]).any()
    )


def test_local_regression_matches_weighted_least_squares_and_recovers_regional_effects(
    spark,
):
    rng = np.random.default_rng(10)
    districts = make_district_grid(spark, 10, 4).withColumn(
        "centroid_y_m", col("centroid_y_m") + F.hash("ubigeo") % 97
    )
    codes = np.repeat(np.arange(39), 12)
    temperatures = rng.uniform(10, 30, len(codes))
    agri_pct = rng.uniform(0, 50, 39)[codes]
    cases = np.rint(
        np.exp(4 + np.where(codes % 10 < 5, 0.1, -0.1) * (temperatures - 20))
    ).astype(int)
    observations = enumerate(zip(codes, temperatures, agri_pct, cases))
    rows = [
        (f"{code:06d}", week(n % 12), *values, 100_000)
        for n, (code, *values) in observations
    ]
    rows += [
        ("000000", week(20), 999.0, 1.0, 5, 100_000),
        ("000000", week(21), NAN, 1.0, 5, 0),
    ]
    schema = """
        ubigeo string, epi_week_start date, temp_mean_c double, agri_pct double, dengue_cases long, population long"""
    fits = fit_local_regressions(
        make_df(spark, schema, rows),
        districts,
        "dengue",
        ["temp_mean_c", "agri_pct"],
        9,
    )

    centroids = (
        districts.orderBy("ubigeo")
        .toPandas()[["centroid_x_m", "centroid_y_m"]]
        .to_numpy()
    )
    design = np.column_stack(
        [
            np.ones(len(codes)),
            *[(x - x.mean()) / x.std() for x in (temperatures, agri_pct)],
        ]
    )
    assert fits.count() == 40
    for fit in fits.collect():
        distances = np.linalg.norm(
            centroids[codes] - centroids[int(fit.ubigeo)], axis=1
        )
        sqrt_weights = np.maximum(1 - (distances / (1000 * fit.bandwidth_km)) ** 2, 0)
        expected, (ss_residual,), *_ = np.linalg.lstsq(
            design * sqrt_weights[:, None], np.log1p(cases) * sqrt_weights
        )
        ss_total = (
            np.cov(np.log1p(cases), aweights=sqrt_weights**2, ddof=0)
            * (sqrt_weights**2).sum()
        )
        assert fit.n_samples == np.count_nonzero(sqrt_weights) == 9 * 12
        assert fit[3:] == pytest.approx(
            [*expected, 1 - ss_residual / ss_total], abs=1e-3
        )
        if int(fit.ubigeo) % 10 in (0, 9):
            assert (fit.temp_mean_c_effect > 0) == (
                int(fit.ubigeo) % 10 == 0
            ) and fit.local_r2 > 0.99


def test_habitat_model_recovers_synthetic_signal_in_held_out_blocks(spark):
    districts = make_district_grid(spark, 10, 2, side=25_000.0)
    cells = district_grid_cells(districts).withColumn("season", lit("DJF"))
    noise = {
        name: pmod(F.hash("grid_col", "grid_row", lit(name)), lit(100))
        for name in [*COVARIATES, "luck"]
    }
    sightings = (col("luck") < (col("temp_mean_c") - col("elevation_m")) / 2).cast(
        "int"
    )
    predictions = predict_suitability(
        cells.withColumns(noise).withColumn("sightings", sightings),
        districts,
        SMALL_TREE_SETTINGS,
    )
    (skill,) = evaluate_suitability(materialise(predictions)).collect()
    assert skill.auc_roc > 0.8 and skill.boyce_index > 0.7


def test_habitat_cell_covariates_match_location_and_season(spark):
    grids = {
        ("temp_mean_c", date(2024, 1, 5)): [[10, 20], [30, 999]],
        ("temp_mean_c", date(2024, 2, 5)): [[12, 22], [32, 40]],
        ("temp_mean_c", date(2024, 3, 5)): [[1, 2], [3, 4]],
        ("elevation_m", None): [[100, 200], [300, -1]],
        ("land_cover", date(2023, 1, 1)): [[1, 4], [4, 4]],
    }
    raster_specs = [(n, *key, cells) for n, (key, cells) in enumerate(grids.items())]
    headers = [
        make_header(n, cells, variable=name, obs_date=day, scene="s")
        for n, name, day, cells in raster_specs
    ]
    tiles = [tile for n, *_, cells in raster_specs for tile in cut(n, cells, 1, 2)]
    sighting = ("vector_occurrence", "Point", 32718, [[[{"x": 1200.0, "y": 1900.0}]]])
    cells = build_habitat_cells(
        make_df(spark, "rasters", headers),
        make_df(spark, "raster_tiles", tiles),
        make_district_grid(spark, 1, 1, side=2000.0),
        make_df(
            spark,
            f"layer string, geometry_type string, srid int, geometry {GEOMETRY_TYPE}",
            [sighting],
        ),
    ).select(
        "season",
        "grid_col",
        "grid_row",
        "temp_mean_c",
        "elevation_m",
        "forest",
        "sightings",
    )
    assert sorted(cells.collect())[:5] == [
        ("DJF", 0, 0, 31, 300, 0, 0),
        ("DJF", 0, 1, 11, 100, 1, 0),
        ("DJF", 1, 0, 40, None, 0, 0),
        ("DJF", 1, 1, 21, 200, 0, 1),
        ("MAM", 0, 0, 3, 300, 0, 0),
    ]


def test_habitat_map_covers_all_land_in_every_season(spark, rough_dir):
    predictions = materialise(
        models.vector_habitat_suitability(spark, rough_dir, SMALL_TREE_SETTINGS)
    )
    land_cells = spatial.cells_in_districts(spark, rough_dir)
    for season in ("DJF", "MAM"):
        scored_cells = predictions.where(
            (col("season") == season) & col("suitability").between(0, 1)
        )
        assert_same_rows(scored_cells.select(*land_cells.columns), land_cells)
    djf_pdf = predictions.where(col("season") == "DJF").toPandas()
    (skill,) = (
        models.habitat_model_skill(spark, rough_dir, SMALL_TREE_SETTINGS)
        .where(col("season") == "DJF")
        .collect()
    )
    assert skill.n_positive == (djf_pdf.sightings > 0).sum() > 0
    assert skill.auc_roc == pytest.approx(
        roc_auc(djf_pdf.held_out_suitability, (djf_pdf.sightings > 0).astype(int))
    )


def test_local_regression_is_finite_on_dirty_data(spark, rough_dir):
    numeric_pdf = (
        models.geographically_weighted_regression(spark, rough_dir)
        .toPandas()
        .select_dtypes("number")
    )
    assert len(numeric_pdf) and np.isfinite(numeric_pdf).all(axis=None)


def test_gradient_sums_match_full_batch_gradient_with_bounded_memory():
    rng = np.random.default_rng(2)
    network = CausalNetwork(8, 9)
    inputs, targets = (
        rng.normal(size=(300, 100, width)).astype(np.float32) for width in (8, 3)
    )
    weekly_arrays = [
        matrix_to_lists(values.reshape(300 * 100, -1)) for values in (inputs, targets)
    ]
    batch = pa.record_batch(
        [split_into_lists(rows, np.full(300, 100)) for rows in weekly_arrays],
        ["inputs", "targets"],
    )
    weights = network.initial_weights(1) + 0.01
    tracemalloc.start()
    (totals,) = _gradient_sums(network, weights, [batch])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    quantiles = np.resize([0.1, 0.5, 0.9], 9)
    expected = network.pinball_gradient(
        weights, inputs.astype(float), np.repeat(targets, 3, axis=2), quantiles
    )
    np.testing.assert_allclose(totals[1:] / totals[0], expected, atol=1e-12)
    assert peak_bytes < 8_000_000
