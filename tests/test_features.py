import numpy as np
import pytest
from pyspark.sql.functions import avg, dayofmonth, isnull, lit

from epiloom.domain import PANEL_KEY
from epiloom.functions.series import cumsum_rolling_mean, trailing_window
from epiloom.operators.features import (
    FeatureSettings,
    add_case_features,
    add_climate_features,
    add_landuse_features,
    add_panel_features,
    add_satellite_features,
    drop_warm_up,
)
from epiloom.operators.risk_index import add_risk_index
from epiloom.operators.spatial.hotspots import compute_hotspot_statistics
from epiloom.plans.feature_runs import build_feature_matrix
from epiloom.queries import features
from epiloom.queries.statements import load_statement
from epiloom.settings import Settings
from epiloom.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    get_physical_plan,
    run_sql,
    make_weekly_series,
)


def test_lags_and_rolling_sums_use_row_offsets_and_handle_missing_values(spark):
    panel = make_weekly_series(
        spark, temp_mean_c=[20, 21, NAN, 23], precip_mm=[None, 2, NAN, 4]
    )
    result = add_climate_features(
        panel, FeatureSettings(lags_weeks=[1], rain_windows_days=[3, 21])
    )
    assert column(result, "temp_mean_lag1w") == [None, 20, 21, None]
    assert column(result, "precip_cumul_3d") == [None, 2, None, 4]
    assert column(result, "precip_cumul_21d") == [None, 2, 2, 6]
    assert "vpd_kpa" not in result.columns


@pytest.mark.parametrize("rows", [1, 3, 20])
def test_cumsum_rolling_mean_matches_sliding_window_mean(spark, rows):
    panel = make_weekly_series(
        spark, value=[None, 0.1, -4, None, None, None, 7.7, 2, 0]
    )
    means = panel.withColumns(
        {
            "long": cumsum_rolling_mean("value", rows),
            "sliding": avg("value").over(trailing_window(rows)),
        }
    )
    assert column(means, "long") == pytest.approx(column(means, "sliding"))


def test_dry_spell_resets_on_wet_or_missing_week(spark):
    panel = make_weekly_series(
        spark, temp_mean_c=[20] * 7, precip_mm=[1, 4.9, 5, 0, NAN, 2, 3]
    )
    assert column(add_climate_features(panel), "dry_spell_weeks") == [
        1,
        2,
        0,
        1,
        0,
        1,
        2,
    ]


def test_vapour_pressure_deficit_is_clipped_at_zero_and_null_for_invalid_temperature(
    spark,
):
    panel = make_weekly_series(
        spark,
        temp_mean_c=[25, 25, 25, -237.3],
        humidity_pct=[60, 110, None, 50],
        precip_mm=[0] * 4,
    )
    assert column(add_climate_features(panel), "vpd_kpa") == [
        pytest.approx(1.267111),
        0,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("temperatures", "expected"),
    [([0.1] * 3, [0, 0, 0]), ([20, None], [None, None]), ([1, 2, 3], [-1, 0, 1])],
)
def test_anomaly_z_score_for_constant_single_value_and_varying_series(
    spark, temperatures, expected
):
    panel = make_weekly_series(spark, temp_mean_c=temperatures, precip_mm=temperatures)
    assert column(add_climate_features(panel), "temp_anomaly_z") == pytest.approx(
        expected
    )


def test_ndvi_trend_is_null_when_window_contains_null(spark):
    result = add_satellite_features(
        make_weekly_series(spark, ndvi_mean=[1, 2, 4, None, 5, 6, 7, 9])
    )
    assert column(result, "ndvi_trend_4w") == pytest.approx(
        [None, 1, 1.5, None, None, None, None, 1.3]
    )


def test_water_area_change_forward_fills_nulls_and_handles_zero_baseline(spark):
    result = add_satellite_features(
        make_weekly_series(spark, surface_water_km2=[0, 0, 2, 4, 3, 0, None, 6, 90, -1])
    )
    assert column(result, "water_area_change_pct") == [None] * 4 + [
        1000,
        None,
        -100,
        50,
        1000,
        -100,
    ]


def test_incidence_is_null_for_zero_population_and_never_negative(spark):
    result = add_case_features(
        make_weekly_series(
            spark, dengue_cases=[5, -1, 5, None], population=[1000, 1000, 0, 1000]
        )
    )
    assert column(result, "dengue_incidence_100k") == [500, 0, None, None]
    assert not [name for name in result.columns if name.startswith("malaria")]


def test_landuse_features_use_available_columns(spark):
    result = add_landuse_features(
        make_weekly_series(
            spark, forest_cover_pct=[50, 60, 70], literacy_pct=[70, 80, 90]
        )
    )
    assert column(result, "eco_edge_index") == [None] * 3
    assert column(result, "social_vulnerability") == pytest.approx([1, 0, -1])
    assert (
        "social_vulnerability"
        not in add_landuse_features(make_weekly_series(spark, agri_pct=[1])).columns
    )


def test_risk_index_weights_are_normalised_over_available_components(spark):
    inputs = make_weekly_series(
        spark, vpd_kpa=[0, 1, 0.5], dengue_cases_ma4w=[1, 0, None]
    )
    assert column(add_risk_index(inputs), "risk_index") == pytest.approx(
        [0.25 / 0.55, 0.30 / 0.55, None]
    )
    assert column(add_risk_index(inputs, {"climate_score": 3, "epi": 1}), "risk_index")[
        :2
    ] == [0.25, 0.75]
    assert column(
        add_risk_index(make_weekly_series(spark, other=[1])), "risk_index"
    ) == [None]
    assert column(
        add_risk_index(make_weekly_series(spark, vpd_kpa=[None])), "risk_index"
    ) == [None]
    with pytest.raises(ValueError, match="component"):
        add_risk_index(inputs, {"weather": 1})


def test_all_series_features_share_one_shuffle_and_one_sort(spark, tiny_dir):
    plan = get_physical_plan(
        add_panel_features(read_table(spark, tiny_dir, "district_weeks"))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


def test_climate_features_prune_unused_columns(spark, tiny_dir):
    assert "dengue_cases" not in get_physical_plan(
        features.climate_features(spark, tiny_dir)
    )


def test_approximate_risk_index_scaling_bounds_are_close_to_exact_percentiles(
    spark, small_dir
):
    result = features.risk_index_approx(spark, small_dir).toArrow()
    raw_columns = result.column_names[:6]
    exact = run_sql(small_dir, load_statement("scored_panel")).select(raw_columns)
    assert_same_rows(result.select(raw_columns), exact)
    for component in ("climate", "habitat", "epi", "social"):
        raw, score = (
            result.select([f"{component}_raw", f"{component}_score"])
            .to_pandas()
            .dropna()
            .to_numpy()
            .T
        )
        unclipped = (score > 0) & (score < 1)
        span, low = np.polyfit(score[unclipped], raw[unclipped], 1)
        for actual, quantile in ((low, 0.02), (low + span, 0.98)):
            lower_bound, upper_bound = np.quantile(
                raw, [quantile - 0.001, quantile + 0.001]
            )
            assert lower_bound - 1e-6 <= actual <= upper_bound + 1e-6


def test_feature_matrix_joins_hotspots_by_key_and_drops_first_row_per_district(
    spark, rough_dir
):
    matrix = features.feature_matrix(spark, rough_dir)
    expected_sql = """
        SELECT * EXCLUDE (climate_raw, habitat_raw, epi_raw, social_raw)
        FROM {{ scored_panel }} LEFT JOIN {{ local_moran }} USING (ubigeo, epi_week_start)
        QUALIFY epi_week_start > min(epi_week_start) OVER (PARTITION BY ubigeo)"""
    assert_same_rows(matrix.drop("moran_significant"), run_sql(rough_dir, expected_sql))
    assert matrix.where(
        isnull("moran_significant") != isnull("dengue_cases_spatial_lag")
    ).isEmpty()


def test_warm_up_period_equals_shortest_lag(spark):
    panel = make_weekly_series(spark, temp_mean_c=[1, 2, 3, 4, 5], precip_mm=[0] * 5)
    matrix = build_feature_matrix(
        panel, settings=Settings(features=FeatureSettings(lags_weeks=[3, 4]))
    )
    assert column(matrix, "temp_mean_lag3w") == [1, 2]


def test_warm_up_rows_are_dropped_per_district_or_globally(spark):
    first_district = make_weekly_series(spark, value=[1, 2, 3])
    panel = first_district.union(
        make_weekly_series(spark, value=[4, 5, 6]).withColumn("ubigeo", lit("010102"))
    )
    assert column(drop_warm_up(panel, 2), "value") == [3, 6]
    assert column(drop_warm_up(panel, 2, each_district=False), "value") == [3, 4, 5, 6]


def test_hotspot_join_precedes_feature_computation_and_preserves_duplicates(
    spark, tiny_dir
):
    panel, districts = (
        read_table(spark, tiny_dir, name) for name in ("district_weeks", "districts")
    )
    panel = panel.union(panel.where(dayofmonth("epi_week_start") == 1))
    matrix = build_feature_matrix(panel, districts)
    before_last_shuffle = get_physical_plan(matrix).partition(
        "Exchange hashpartitioning"
    )[2]
    assert "temp_mean_lag1w" not in before_last_shuffle
    expected = build_feature_matrix(panel).join(
        compute_hotspot_statistics(panel, districts), PANEL_KEY, "left"
    )
    assert matrix.columns == expected.columns
    assert_same_rows(matrix, expected)
