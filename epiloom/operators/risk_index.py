"""The composite risk index: climate, habitat, case burden and social vulnerability on one 0..1 scale."""

from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from epiloom.domain import PANEL_KEY, require_one_of
from epiloom.functions.numeric import EPSILON, sum_columns, clip, nan_to_null, row_mean
from epiloom.operators.features import add_panel_features
from epiloom.primitives.quantiles import approximate_percentiles, exact_percentiles
from epiloom.runtime import cached, materialise

# The features that each component averages, as name patterns, and the component's weight in the index.
COMPONENT_INPUTS = {
    "climate": ("temp_anomaly_z", "precip_cumul_30d", "vpd_kpa"),
    "habitat": ("water_area_lag4w", "defor_cumul_24w", "eco_edge_index"),
    "epi": ("*_incidence_100k", "*_ma4w"),
    "social": ("social_vulnerability",),
}
COMPONENT_WEIGHTS = {"climate": 0.30, "habitat": 0.25, "epi": 0.25, "social": 0.20}

# The table-wide percentiles that become 0 and 1, so that a few impossible values cannot flatten the scale.
SCALING_PERCENTILES = (0.02, 0.98)

RAW_SCORE_COLUMNS = [f"{component}_raw" for component in COMPONENT_INPUTS]


def add_raw_scores(features: DataFrame) -> DataFrame:
    """Add ``<component>_raw``, the mean of the row's non-null inputs, for each component that has any input."""
    raw = {}
    for component, patterns in COMPONENT_INPUTS.items():
        inputs = [
            name
            for name in features.columns
            if any(fnmatchcase(name, pattern) for pattern in patterns)
        ]
        if inputs:
            raw[f"{component}_raw"] = nan_to_null(row_mean(inputs))
    return features.withColumns(raw)


def compute_scaling_limits(
    scored: DataFrame, exact: bool = True
) -> dict[str, list[float | None]]:
    """The values of each raw score that become 0 and 1. With ``exact=False`` this takes a single pass."""
    raw = _available_raw_score_columns(scored)
    percentiles = exact_percentiles if exact else approximate_percentiles
    return percentiles(scored, raw, SCALING_PERCENTILES) if raw else {}


def scale_raw_scores(
    scored: DataFrame,
    limits: Mapping[str, Sequence[float | None]],
    weights: Mapping[str, float] = COMPONENT_WEIGHTS,
) -> DataFrame:
    """Add ``<component>_score`` for every raw score in ``limits``, and their weighted mean as ``risk_index``."""
    scores = {
        name.replace("_raw", "_score"): _rescale(col(name), *ends)
        for name, ends in limits.items()
    }
    terms = list(weighted_components(list(scores), weights).values())
    index = sum_columns(terms) if terms else lit(None).cast("double")
    return scored.withColumns(scores).withColumn("risk_index", index)


def add_risk_index(
    features: DataFrame,
    weights: Mapping[str, float] = COMPONENT_WEIGHTS,
    exact: bool = True,
) -> DataFrame:
    """Add the component scores that the features allow, and ``risk_index``.

    The scale comes from the whole table, so this runs a job over the few features that it needs.
    """
    scored = add_raw_scores(features)
    with cached(scored.select(*_available_raw_score_columns(scored))) as raw:
        limits = compute_scaling_limits(raw, exact)
    return scale_raw_scores(scored, limits, weights).drop(*RAW_SCORE_COLUMNS)


def score_panel(
    panel: DataFrame, keep: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """From a plain panel to its keys, raw scores, scores and index, plus the features named in ``keep``.

    The few columns that remain are stored first, so the windows are evaluated once for both scale and result.
    """
    scored = add_raw_scores(add_panel_features(panel))
    narrow = materialise(
        scored.select(*PANEL_KEY, *keep, *_available_raw_score_columns(scored))
    )
    return scale_raw_scores(narrow, compute_scaling_limits(narrow, exact))


def weighted_components(
    columns: Sequence[str], weights: Mapping[str, float] = COMPONENT_WEIGHTS
) -> dict[str, Column]:
    """What each score among ``columns`` adds to the index. Weights may be named ``epi`` or ``epi_score``.

    The weights are rescaled over the scores that exist as columns, so a null score makes the index null.
    """
    named = {name.removesuffix("_score"): weight for name, weight in weights.items()}
    for component in named:
        require_one_of("A weighted component", component, COMPONENT_INPUTS)
    used = {
        f"{component}_score": weight
        for component, weight in named.items()
        if f"{component}_score" in columns
    }
    total = sum(used.values())
    return {
        name: col(name) * (weight / total) for name, weight in used.items() if total > 0
    }


def _available_raw_score_columns(scored: DataFrame) -> list[str]:
    return [name for name in RAW_SCORE_COLUMNS if name in scored.columns]


def _rescale(raw: Column, low: float | None, high: float | None) -> Column:
    return raw if low is None else clip((raw - low) / (high - low + EPSILON), 0.0, 1.0)
