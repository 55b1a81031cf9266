"""Domain constants shared by all jobs: key columns, diseases, limits and the analysis grid."""

from collections.abc import Collection, Mapping

DISTRICT_COL = "ubigeo"
WEEK_COL = "epi_week_start"
PANEL_KEY = [DISTRICT_COL, WEEK_COL]
SCORE_KEY = [DISTRICT_COL, "disease", WEEK_COL]

DISEASES = ("dengue", "malaria", "leptospirosis", "leishmaniasis", "bartonellosis")
REGIONS = ("coast", "sierra", "amazon")
DOMAINS = ("climatic", "satellite", "epidemiological", "landuse", "socioeconomic")

# A district code is exactly six ASCII digits.
DISTRICT_CODE_PATTERN = r"\A[0-9]{6}\z"

CASE_COLUMNS = {disease: f"{disease}_cases" for disease in DISEASES}
CLIMATE_COLUMNS = (
    "temp_mean_c",
    "temp_max_c",
    "temp_min_c",
    "precip_mm",
    "humidity_pct",
)

# Physically valid range for each weekly measure. Bounds are inclusive.
PHYSICAL_RANGES = {
    "temp_mean_c": (-10.0, 45.0),
    "temp_max_c": (-5.0, 50.0),
    "temp_min_c": (-20.0, 40.0),
    "precip_mm": (0.0, 1500.0),
    "humidity_pct": (0.0, 100.0),
    "ndvi_mean": (-0.2, 1.0),
    "lst_day_c": (-5.0, 65.0),
    "dengue_cases": (0.0, 50000.0),
    "malaria_cases": (0.0, 20000.0),
}

# Maps each raster variable to the panel column whose physical range applies to it.
RASTER_MEASURES = {
    "temp_mean_c": "temp_mean_c",
    "precip_mm": "precip_mm",
    "lst_day_c": "lst_day_c",
    "ndvi": "ndvi_mean",
    "ndvi_16d": "ndvi_mean",
}

# Raster variables with daily scenes and a panel column of the same name.
DAILY_VARIABLES = ("precip_mm", "temp_mean_c", "lst_day_c")

# Class codes in the land-cover mosaics. Any unlisted code is treated as other land cover.
LAND_COVER_CODES = {"forest": 1, "agriculture": 2, "mining": 3, "urban": 4, "water": 5}

# Minimum risk score for each alert level, in ascending order.
Thresholds = Mapping[str, float]
ALERT_THRESHOLDS: Thresholds = {"warning": 0.40, "alert": 0.65, "critical": 0.80}

# Subset of features shown in audits and explanations.
AUDIT_FEATURES = (
    "temp_mean_c",
    "temp_anomaly_z",
    "precip_cumul_30d",
    "ndvi_mean",
    "defor_cumul_24w",
    "dengue_cases_lag2w",
)

# Number of features listed in a feature importance ranking.
TOP_FEATURE_COUNT = 30

HORIZONS_WEEKS = (4, 8, 12)
MAX_HORIZON_WEEKS = 12
SEED = 42

# Geographic CRS (longitude/latitude) and the raster analysis grid: UTM zone 18S with 1 km cells.
WGS84 = 4326
ANALYSIS_SRID = 32718
CELL_SIZE_M = 1000.0


def require_one_of(name: str, value: object, allowed: Collection) -> None:
    """Raise ``ValueError`` if a job parameter is not one of the allowed values."""
    if value not in allowed:
        raise ValueError(
            f"{name} must be one of {', '.join(map(str, allowed))}; got {value!r}"
        )


def require_between(name: str, value: float, low: float, high: float) -> None:
    """Raise ``ValueError`` if a job parameter is outside ``[low, high]`` or is NaN."""
    if not low <= value <= high:
        raise ValueError(f"{name} must lie in {low}..{high}; got {value!r}")
