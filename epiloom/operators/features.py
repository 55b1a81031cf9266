"""Model features for the weekly panel: climate, satellite, case history and land use.

Each feature family checks the panel's schema and skips features whose input columns are missing. Anomalies
compare a week with the district's whole series, including later weeks; for point-in-time features, filter
the panel to that week's history first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, stddev_samp, struct, try_divide

from epiloom.domain import PANEL_KEY
from epiloom.functions.numeric import (
    sum_columns,
    clip,
    incidence_per_100k,
    nan_to_null,
    z_score,
)
from epiloom.functions.series import (
    anomaly,
    series_lag,
    percent_change,
    series_row_number,
    consecutive_true_count,
    trailing_window,
    rolling_slope,
)
from epiloom.primitives.columns import nan_as_null

DRY_WEEK_THRESHOLD_MM = 5.0

# Maximum lookback, in rows, of the fixed-lag features.
_FIXED_LAG_ROWS = 4

# Maps each disease's feature prefix to its case count column.
CASE_FEATURE_PREFIXES = {
    "dengue": "dengue_cases",
    "malaria": "malaria_cases",
    "lepto": "leptospirosis_cases",
}

# Weight of each standardised measure in the social vulnerability score. Water access and literacy are protective.
VULNERABILITY_WEIGHTS = {
    "poverty_pct": 0.35,
    "water_access_hh_pct": -0.30,
    "literacy_pct": -0.20,
    "dist_healthcare_km": 0.15,
}


@dataclass(frozen=True)
class FeatureSettings:
    """The lags and windows to build, and the panel column for each measure."""

    lags_weeks: Sequence[int] = (1, 2, 4, 8)
    rain_windows_days: Sequence[int] = (15, 30, 60)
    cases: Mapping[str, str] = field(default_factory=CASE_FEATURE_PREFIXES.copy)
    temperature: str = "temp_mean_c"
    rain: str = "precip_mm"
    humidity: str = "humidity_pct"
    vegetation: str = "ndvi_mean"
    surface_temperature: str = "lst_day_c"
    surface_water: str = "surface_water_km2"
    deforestation: str = "deforestation_ha"
    population: str = "population"


DEFAULT_FEATURES = FeatureSettings()


def add_climate_features(
    panel: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add temperature and rain lags, cumulative rain, temperature anomaly, dry spells and vapour pressure deficit."""
    return nan_as_null(panel).withColumns(_climate_features(panel.columns, settings))


def add_satellite_features(
    panel: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add vegetation trend and anomaly, surface-temperature anomaly, surface-water change and forest loss."""
    return nan_as_null(panel).withColumns(_satellite_features(panel.columns, settings))


def add_case_features(
    panel: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add case lags, incidence per 100,000 and a four-week moving average for each disease."""
    return nan_as_null(panel).withColumns(_case_features(panel.columns, settings))


def add_landuse_features(panel: DataFrame) -> DataFrame:
    """Add the forest-agriculture edge index, anthropogenic pressure and social vulnerability.

    Missing land-cover columns are added as null, so the features derived from them are also null.
    """
    cover_cols = ("forest_cover_pct", "agri_pct", "mining_pct")
    missing_cols = {
        name: lit(None).cast("double")
        for name in cover_cols
        if name not in panel.columns
    }
    forest, agriculture, mining = map(col, cover_cols)
    indices = {
        "eco_edge_index": clip(forest * agriculture / 100, 0.0, 100.0),
        "anthropogenic_pressure": 0.4 * agriculture
        + 0.4 * mining
        + 0.2 * clip(100 - forest, 0.0, 100.0),
    }
    return _add_social_vulnerability(
        nan_as_null(panel).withColumns(missing_cols).withColumns(indices)
    )


def add_panel_features(
    panel: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add all four feature families with a single shuffle."""
    input_cols = panel.columns
    series_features = {
        **_climate_features(input_cols, settings),
        **_satellite_features(input_cols, settings),
        **_case_features(input_cols, settings),
    }
    with_landuse = add_landuse_features(panel)
    return with_landuse.withColumns(series_features).select(
        *dict.fromkeys([*input_cols, *series_features, *with_landuse.columns])
    )


def short_range_features(
    input_cols: Sequence[str], settings: FeatureSettings
) -> tuple[dict[str, Column], int]:
    """Return the lag, trend and cumulative rain features, and a lookback in rows sufficient to compute them."""
    series_features = {
        **_climate_features(input_cols, settings),
        **_satellite_features(input_cols, settings),
        **_case_features(input_cols, settings),
    }
    name_patterns = ("_lag", "_trend_", "precip_cumul_")
    lookback_rows = max(
        [
            _FIXED_LAG_ROWS,
            *settings.lags_weeks,
            *[days // 7 for days in settings.rain_windows_days],
        ]
    )
    return {
        name: value
        for name, value in series_features.items()
        if any(pattern in name for pattern in name_patterns)
    }, lookback_rows


def drop_warm_up(
    features: DataFrame, num_rows: int, each_district: bool = True
) -> DataFrame:
    """Drop the first ``num_rows`` rows in key order: per district if ``each_district``, otherwise of the whole table."""
    if each_district:
        return (
            features.withColumn("_position", series_row_number())
            .filter(col("_position") > num_rows)
            .drop("_position")
        )
    return features.join(
        features.select(*PANEL_KEY).orderBy(*PANEL_KEY).limit(num_rows),
        PANEL_KEY,
        "left_anti",
    )


def vapour_pressure_deficit(celsius: Column, humidity_pct: Column) -> Column:
    """Compute the vapour pressure deficit in kPa, using Tetens' formula for saturation pressure."""
    saturation_kpa = 0.6108 * exp(try_divide(17.27 * celsius, celsius + 237.3))
    return clip(nan_to_null(saturation_kpa * (1 - humidity_pct / 100)), 0.0)


def _lag_features(
    prefix: str, value: Column, settings: FeatureSettings
) -> dict[str, Column]:
    return {
        f"{prefix}_lag{weeks}w": series_lag(value, weeks)
        for weeks in settings.lags_weeks
    }


def _climate_features(
    input_cols: Sequence[str], settings: FeatureSettings
) -> dict[str, Column]:
    temperature = col(settings.temperature)
    rain = col(settings.rain)
    rain_windows = {
        days: trailing_window(max(1, days // 7)) for days in settings.rain_windows_days
    }
    features = {
        **_lag_features("temp_mean", temperature, settings),
        **_lag_features("precip", rain, settings),
        **{
            f"precip_cumul_{days}d": F.sum(rain).over(window)
            for days, window in rain_windows.items()
        },
        "temp_anomaly_z": anomaly(temperature),
        "dry_spell_weeks": consecutive_true_count(rain < DRY_WEEK_THRESHOLD_MM),
    }
    if settings.humidity in input_cols:
        features["vpd_kpa"] = vapour_pressure_deficit(
            temperature, col(settings.humidity)
        )
    return features


def _satellite_features(
    input_cols: Sequence[str], settings: FeatureSettings
) -> dict[str, Column]:
    feature_specs = {
        "ndvi_trend_4w": (settings.vegetation, lambda ndvi: rolling_slope(ndvi, 4)),
        "ndvi_anomaly_z": (settings.vegetation, anomaly),
        "lst_anomaly_z": (settings.surface_temperature, anomaly),
        "water_area_lag4w": (settings.surface_water, lambda area: series_lag(area, 4)),
        "water_area_change_pct": (
            settings.surface_water,
            lambda area: percent_change(area, 4, -100.0, 1000.0),
        ),
        "defor_cumul_24w": (
            settings.deforestation,
            lambda area: F.sum(area).over(trailing_window(24)),
        ),
    }
    return {
        name: transform(col(source_col))
        for name, (source_col, transform) in feature_specs.items()
        if source_col in input_cols
    }


def _case_features(
    input_cols: Sequence[str], settings: FeatureSettings
) -> dict[str, Column]:
    def build_disease_features(prefix: str, cases: Column) -> dict[str, Column]:
        incidence = incidence_per_100k(cases, settings.population)
        incidence_features = {
            f"{prefix}_incidence_100k": incidence,
            f"{prefix}_incidence_lag4w": series_lag(incidence, 4),
        }
        return {
            **_lag_features(f"{prefix}_cases", cases, settings),
            **(incidence_features if settings.population in input_cols else {}),
            f"{prefix}_cases_ma4w": avg(cases).over(trailing_window(4)),
        }

    disease_features = [
        build_disease_features(prefix, col(name))
        for prefix, name in settings.cases.items()
        if name in input_cols
    ]
    return {
        name: value for features in disease_features for name, value in features.items()
    }


def _add_social_vulnerability(panel: DataFrame) -> DataFrame:
    """Add the social vulnerability score, a clipped weighted sum of z-scores.

    Weights are normalised over the available columns, not per row, so any null input makes the score null.
    """
    weights = {
        name: weight
        for name, weight in VULNERABILITY_WEIGHTS.items()
        if name in panel.columns
    }
    if not weights:
        return panel
    moments = [
        struct(avg(name).alias("mean"), stddev_samp(name).alias("sd")).alias(name)
        for name in weights
    ]
    global_stats = col("_moments")
    score = sum_columns(
        weight
        * z_score(col(name), global_stats[name]["mean"], global_stats[name]["sd"])
        for name, weight in weights.items()
    )
    return (
        panel.withColumn("_moments", panel.agg(struct(*moments)).scalar())
        .withColumn(
            "social_vulnerability",
            clip(score / sum(map(abs, weights.values())), -3.0, 3.0),
        )
        .drop("_moments")
    )
