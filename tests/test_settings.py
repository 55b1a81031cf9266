"""Tests for loading the settings file and applying it to jobs."""

from importlib.resources import files

import pytest
from pyspark.sql.functions import col, every

from epiloom.cli import main
from epiloom.settings import DEFAULT_SETTINGS, load_settings
from epiloom.sources.tables import read_table

EXAMPLE_SETTINGS_PATH = files("epiloom") / "settings.example.toml"


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(text):
        path = tmp_path / "settings.toml"
        path.write_text(text)
        return path

    return write_settings


def test_example_file_matches_defaults():
    assert load_settings(EXAMPLE_SETTINGS_PATH) == DEFAULT_SETTINGS


def test_partial_config_overrides_only_specified_keys(settings_file):
    settings = load_settings(
        settings_file("alert_thresholds.warning = 0.2\ngrid.cell_size = 500")
    )
    assert settings.alert_thresholds == {"warning": 0.2, "alert": 0.65, "critical": 0.8}
    assert (settings.grid.srid, settings.grid.cell_size) == (32718, 500)


@pytest.mark.parametrize(
    "text",
    [
        "fold = 3",
        "grid.cellsize = 500",
        "index_weights.weather = 1",
        "index_weights.epi = -1",
        "alert_thresholds.alert = 0.9",
        "alert_thresholds.critical = nan",
        "diseases = ['flu']",
        "horizons_weeks = [13]",
        "imputation = 'guess'",
        "folds = 1",
        "grid.srid = 3857",
        "grid.cell_size = 0",
        "grid.resampling = 'cubic'",
        "budget.trials = 0",
        "budget.depths = [5, 3]",
    ],
)
def test_unknown_keys_and_invalid_values_are_rejected(settings_file, text):
    with pytest.raises(ValueError):
        load_settings(settings_file(text))


def test_alert_levels_use_configured_thresholds(
    spark, tiny_dir, tmp_path, settings_file
):
    config_path = settings_file(
        "alert_thresholds = {warning = 0.05, alert = 0.1, critical = 0.2}"
    )
    main(
        f"publish --data {tiny_dir} --output {tmp_path} --config {config_path}".split(),
        spark,
    )
    for table in ("risk", "alerts"):
        rows = (
            spark.read.parquet(f"{tmp_path}/{table}")
            .dropna(subset="risk_score")
            .collect()
        )
        assert any(0.2 <= row.risk_score < 0.4 for row in rows)
        assert all(
            (row.alert_level == "critical") == (row.risk_score >= 0.2) for row in rows
        )


def test_feature_matrix_uses_configured_imputation_lags_and_weights(
    spark, rough_dir, tmp_path, settings_file
):
    config_path = settings_file("""imputation = "mice"
        contiguity = "rook"
        features.lags_weeks = [3]
        index_weights = {climate = 1, habitat = 0, epi = 0, social = 0}""")
    main(
        f"matrix --data {rough_dir} --output {tmp_path} --config {config_path}".split(),
        spark,
    )
    matrix = spark.read.parquet(f"{tmp_path}/matrix")
    assert (
        "temp_mean_lag1w" not in matrix.columns
        and matrix.filter(col("temp_mean_lag3w").isNull()).isEmpty()
    )
    assert (
        matrix.dropna(subset="risk_index")
        .agg(every(col("risk_index") == col("climate_score")))
        .first()[0]
    )


def test_map_raster_uses_configured_grid(spark, tiny_dir, tmp_path, settings_file):
    config_path = settings_file("grid = {srid = 32717, cell_size = 250}")
    command = f"map --format grid --week 2024-W10 --model-version v1 --data {tiny_dir} --output {tmp_path}"
    main([*command.split(), "--config", str(config_path)], spark)
    (header,) = read_table(spark, str(tmp_path), "rasters").collect()
    assert (header.srid, header.dx, header.variable, str(header.obs_date)) == (
        32717,
        250,
        "dengue_risk",
        "2024-03-04",
    )
