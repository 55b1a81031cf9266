"""What a deployment may choose, read from one TOML file. ``settings.example.toml`` has every key and default."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from itertools import pairwise
from pathlib import Path

from epiloom.domain import (
    ALERT_THRESHOLDS,
    DISEASES,
    HORIZONS_WEEKS,
    MAX_HORIZON_WEEKS,
    Thresholds,
    require_between,
    require_one_of,
)
from epiloom.models.tuning import FULL_BUDGET, TuningBudget
from epiloom.operators.features import DEFAULT_FEATURES, FeatureSettings
from epiloom.operators.folds import BLOCK_KM, FOLDS
from epiloom.operators.impute import IMPUTATION_METHODS
from epiloom.operators.raster.warp import DEFAULT_WARP, WarpSettings
from epiloom.operators.risk_index import COMPONENT_WEIGHTS
from epiloom.operators.spatial.contiguity import CONTIGUITY_RULES

NO_IMPUTATION = "none"


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs. Values are validated on construction, before any job starts."""

    diseases: Sequence[str] = ("dengue",)
    horizons_weeks: Sequence[int] = HORIZONS_WEEKS
    model_features: Sequence[str] = ()
    gap_policy: bool = False
    imputation: str = NO_IMPUTATION
    contiguity: str = "queen"
    folds: int = FOLDS
    block_km: float = BLOCK_KM
    grid: WarpSettings = DEFAULT_WARP
    features: FeatureSettings = DEFAULT_FEATURES
    budget: TuningBudget = FULL_BUDGET
    index_weights: Mapping[str, float] = field(
        default_factory=lambda: dict(COMPONENT_WEIGHTS)
    )
    alert_thresholds: Thresholds = field(default_factory=lambda: dict(ALERT_THRESHOLDS))

    def __post_init__(self) -> None:
        for disease in self.diseases:
            require_one_of("A disease", disease, DISEASES)
        for horizon in self.horizons_weeks:
            require_between("A horizon", horizon, 1, MAX_HORIZON_WEEKS)
        require_one_of(
            "imputation", self.imputation, (NO_IMPUTATION, *IMPUTATION_METHODS)
        )
        require_one_of("contiguity", self.contiguity, CONTIGUITY_RULES)
        if self.folds < 2 or self.block_km <= 0:
            raise ValueError(
                "Cross-validation needs at least two folds, and blocks of a positive size"
            )
        if min(self.index_weights.values()) < 0 or not any(self.index_weights.values()):
            raise ValueError(
                f"Index weights must not be negative or all 0; got {self.index_weights}"
            )
        thresholds = [self.alert_thresholds[level] for level in ALERT_THRESHOLDS]
        if not all(lower < upper <= 1 for lower, upper in pairwise([0, *thresholds])):
            raise ValueError(
                f"Alert thresholds must rise from above 0 to at most 1; got {self.alert_thresholds}"
            )


DEFAULT_SETTINGS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Load a TOML file and merge it over the default settings. Unknown keys raise an error to catch typos."""
    return _apply_override(
        DEFAULT_SETTINGS, tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _apply_override(default: object, override: object) -> object:
    """Apply an override to a default value. TOML tables are merged recursively by key."""
    if not isinstance(override, dict):
        return tuple(override) if isinstance(override, list) else override
    default_values = (
        {f.name: getattr(default, f.name) for f in fields(default)}
        if is_dataclass(default)
        else default
    )
    for key in override:
        require_one_of("A setting", key, default_values)
    changes = {
        key: _apply_override(default_values[key], value)
        for key, value in override.items()
    }
    return (
        replace(default, **changes) if is_dataclass(default) else {**default, **changes}
    )
