"""Feature and target definitions for the models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, when

from epiloom.domain import CASE_COLUMNS, DISEASES, PHYSICAL_RANGES, require_one_of
from epiloom.functions.numeric import incidence_per_100k, null_if_out_of_range
from epiloom.functions.series import anomaly, series_lead, cumsum_rolling_mean
from epiloom.operators.features import (
    CASE_FEATURE_PREFIXES,
    DEFAULT_FEATURES,
    FeatureSettings,
    add_panel_features,
)
from epiloom.operators.targets import outbreak_label

CLASSIFICATION = "classification"
REGRESSION = "regression"

# Supported outcomes and the task type of each.
OUTBREAK = "outbreak"
CASES = "cases"
INCIDENCE = "incidence"
TASKS = {OUTBREAK: CLASSIFICATION, CASES: REGRESSION, INCIDENCE: REGRESSION}

# Saved with every model. Bump it whenever a feature definition changes.
FEATURE_SCHEMA_VERSION = "v1"

# Trailing mean window sizes, in rows, for each signal. Comparing recent temperature with the half-year mean
# distinguishes the start of a season from its end.
_SHARED_WINDOWS = {
    "temp_z": (2, 26),
    "rain_z": (4,),
    "ndvi_z": (4,),
    "lst_z": (4,),
    "water_z": (4,),
    "log_cleared": (24,),
}
_CASE_WINDOWS = {"cases_z": (3,), "log_cases": (52,)}
# The feature used as the regression offset for each outcome. Only incidence models need the second one.
_LEVELS = {CASES: "{disease}_log_cases_52w", INCIDENCE: "{disease}_log_incidence_52w"}
_SATELLITE_COLUMNS = ("ndvi_mean", "lst_day_c", "surface_water_km2", "deforestation_ha")
_LAND_USE_COLUMNS = ("forest_cover_pct", "agri_pct", "urban_pct")

# Columns added by the four feature families with default settings, plus the spatial lag of dengue cases.
ENGINEERED_FEATURES = (
    *[
        f"{measure}_lag{weeks}w"
        for measure in ("temp_mean", "precip")
        for weeks in DEFAULT_FEATURES.lags_weeks
    ],
    *[f"precip_cumul_{days}d" for days in DEFAULT_FEATURES.rain_windows_days],
    *("temp_anomaly_z", "dry_spell_weeks", "vpd_kpa"),
    *(
        "ndvi_trend_4w",
        "ndvi_anomaly_z",
        "lst_anomaly_z",
        "water_area_lag4w",
        "water_area_change_pct",
    ),
    "defor_cumul_24w",
    *[
        f"{prefix}_cases_lag{weeks}w"
        for prefix in CASE_FEATURE_PREFIXES
        for weeks in DEFAULT_FEATURES.lags_weeks
    ],
    *[
        f"{prefix}_incidence_{suffix}"
        for prefix in CASE_FEATURE_PREFIXES
        for suffix in ("100k", "lag4w")
    ],
    *[f"{prefix}_cases_ma4w" for prefix in CASE_FEATURE_PREFIXES],
    *(
        "eco_edge_index",
        "anthropogenic_pressure",
        "social_vulnerability",
        "dengue_cases_spatial_lag",
    ),
)


def mask_out_of_range(col_name: str) -> Column:
    """Return a panel column with physically impossible values replaced by null."""
    return null_if_out_of_range(
        col(col_name), *PHYSICAL_RANGES.get(col_name, (0.0, math.inf))
    )


def climate_z_scores(baseline: Column | None = None) -> dict[str, Column]:
    """Return per-district z-scores of weekly temperature, rainfall and humidity."""
    return {
        "temp_z": anomaly(mask_out_of_range("temp_mean_c"), baseline),
        "rain_z": anomaly(log1p(mask_out_of_range("precip_mm")), baseline),
        "humidity_z": anomaly(mask_out_of_range("humidity_pct"), baseline),
    }


def model_features(
    disease: str, features: Sequence[str] | None = None, outcome: str = OUTBREAK
) -> list[str]:
    """Return a disease's feature names from ``features`` or the defaults, filling in any ``{disease}`` placeholder.

    The defaults cover weather, vegetation, surface water, forest loss, land use and the disease's case history.
    """
    require_one_of("disease", disease, DISEASES)
    if features is None:
        level_features = [_LEVELS[outcome]] if outcome in _LEVELS else []
        features = [
            *_trailing_mean_specs([disease]),
            *_LAND_USE_COLUMNS,
            *level_features,
        ]
    require_features(features)
    return list(dict.fromkeys(name.replace("{disease}", disease) for name in features))


def add_features(
    panel_df: DataFrame,
    features: Sequence[str],
    settings: FeatureSettings = DEFAULT_FEATURES,
    baseline: Column | None = None,
) -> DataFrame:
    """Add any ``features`` missing from the panel, using the default features and the four feature families.

    Most defaults are trailing means of per-district anomalies. Outbreaks are defined relative to each district's
    own history, so these features generalise to unseen districts. ``baseline`` selects the reference rows for the
    anomalies (all rows by default). Unknown feature names raise a ``ValueError``.
    """
    require_features(features)
    missing_optional_cols = [
        name
        for name in (*_SATELLITE_COLUMNS, *_LAND_USE_COLUMNS)
        if name not in panel_df.columns
    ]
    df = panel_df.withColumns(
        dict.fromkeys(missing_optional_cols, lit(None).cast("double"))
    )
    missing_features = set(features) - set(df.columns)
    specs = _trailing_mean_specs(DISEASES, _CASE_WINDOWS | {"log_incidence": (52,)})
    required_specs = {
        name: spec for name, spec in specs.items() if name in missing_features
    }
    if missing_features - required_specs.keys():
        df = add_panel_features(df, settings)
    if unknown := missing_features - required_specs.keys() - set(df.columns):
        raise ValueError(
            f"These features are unknown, or their inputs are missing: {', '.join(sorted(unknown))}"
        )
    signals = {
        signal: _build_signal(signal, baseline) for signal, _ in required_specs.values()
    }
    means = {
        name: cumsum_rolling_mean(signal, window_size)
        for name, (signal, window_size) in required_specs.items()
    }
    return df.withColumns(signals).withColumns(means).drop(*signals)


def target(disease: str, horizon: int, outcome: str = OUTBREAK) -> Column:
    """Return the target ``horizon`` rows ahead: the outbreak label, the range-checked case count or its incidence."""
    require_one_of("outcome", outcome, TASKS)
    cases_col = CASE_COLUMNS[disease]
    population = when(col("population") > 0, col("population"))
    if outcome == OUTBREAK:
        return outbreak_label(cases_col, horizon)
    return series_lead(
        (
            mask_out_of_range(cases_col)
            if outcome == CASES
            else incidence_per_100k(mask_out_of_range(cases_col), population)
        ),
        horizon,
    )


def find_level_feature(
    features: Sequence[str], disease: str, outcome: str
) -> str | None:
    """Return the name of the offset feature (a district's trailing mean log outcome) if it is in ``features``."""
    level_feature = _LEVELS.get(outcome, "").format(disease=disease)
    return level_feature if level_feature in features else None


def require_features(features: Sequence[str]) -> None:
    """Reject an empty feature list."""
    if not features:
        raise ValueError("A model needs at least one feature")


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, replacing null and non-finite values with 0."""
    require_features(features)
    values = (col(f"`{name}`").cast("double") for name in features)
    return array(
        *[when(F.abs(value) < math.inf, value).otherwise(0.0) for value in values]
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Return ``feature_array`` as an MLlib vector."""
    return array_to_vector(feature_array(features))


def _trailing_mean_specs(
    diseases: Sequence[str], case_windows: Mapping = _CASE_WINDOWS
) -> dict[str, tuple[str, int]]:
    """Map each default trailing mean feature to its signal and its window size in rows."""
    disease_windows = {
        f"{disease}_{signal}": sizes
        for disease in diseases
        for signal, sizes in case_windows.items()
    }
    windows = _SHARED_WINDOWS | disease_windows
    return {
        f"{signal}_{size}w": (signal, size)
        for signal, sizes in windows.items()
        for size in sizes
    }


def _build_signal(name: str, baseline: Column | None) -> Column:
    match name.split("_"):
        case [disease, "log", "cases"]:
            return log1p(mask_out_of_range(CASE_COLUMNS[disease]))
        case [disease, "log", "incidence"]:
            return log1p(
                incidence_per_100k(
                    mask_out_of_range(CASE_COLUMNS[disease]), col("population")
                )
            )
        case [disease, "cases", "z"]:
            return anomaly(log1p(mask_out_of_range(CASE_COLUMNS[disease])), baseline)
        case ["log", "cleared"]:
            return log1p(mask_out_of_range("deforestation_ha"))
        case ["rain", "z"]:
            return anomaly(log1p(mask_out_of_range("precip_mm")), baseline)
    source_cols = {
        "temp_z": "temp_mean_c",
        "ndvi_z": "ndvi_mean",
        "lst_z": "lst_day_c",
        "water_z": "surface_water_km2",
    }
    return anomaly(mask_out_of_range(source_cols[name]), baseline)
