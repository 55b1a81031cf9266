"""Prediction targets: future case counts and outbreak labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, percentile, rint, struct

from epiloom.domain import CASE_COLUMNS, DISEASES, HORIZONS_WEEKS, PANEL_KEY, SCORE_KEY
from epiloom.functions.numeric import incidence_per_100k
from epiloom.functions.series import series_lead, full_series_window


def outbreak_threshold(cases: Column | str) -> Column:
    """Return the linearly interpolated 90th percentile of the district's case counts.

    For integer counts this is a multiple of 0.1. Rounding to one decimal place removes the floating-point error
    that would otherwise affect the comparison when a count equals the threshold.
    """
    return rint(percentile(cases, 0.9).over(full_series_window()) * 10) / 10


def outbreak_label(cases: Column | str, horizon: int) -> Column:
    """Return 1 if the count ``horizon`` rows ahead reaches the outbreak threshold, 0 if not, or null if unknown."""
    return (series_lead(cases, horizon) >= outbreak_threshold(cases)).cast("int")


def build_case_targets(
    panel: DataFrame,
    diseases: Sequence[str] = DISEASES,
    horizons: Sequence[int] = HORIZONS_WEEKS,
) -> DataFrame:
    """Build ``cases_t<H>`` and ``incidence_t<H>`` for every district, disease and week."""

    def build_targets(cases_col: str) -> dict[str, Column]:
        incidence = incidence_per_100k(cases_col, "population")
        return {
            **{
                f"cases_t{horizon}": series_lead(cases_col, horizon)
                for horizon in horizons
            },
            **{
                f"incidence_t{horizon}": series_lead(incidence, horizon)
                for horizon in horizons
            },
        }

    return _unpivot_disease_targets(panel, diseases, build_targets)


def build_outbreak_targets(
    panel: DataFrame,
    diseases: Sequence[str] = DISEASES,
    horizons: Sequence[int] = HORIZONS_WEEKS,
) -> DataFrame:
    """Build ``threshold``, ``cases_t<H>`` and ``label_t<H>`` for every district, disease and week."""

    def build_targets(cases_col: str) -> dict[str, Column]:
        return {
            "threshold": outbreak_threshold(cases_col),
            **{f"cases_t{h}": series_lead(cases_col, h) for h in horizons},
        }

    labels = {
        f"label_t{h}": (col(f"cases_t{h}") >= col("threshold")).cast("int")
        for h in horizons
    }
    return _unpivot_disease_targets(panel, diseases, build_targets).withColumns(labels)


def _unpivot_disease_targets(
    panel: DataFrame,
    diseases: Sequence[str],
    build_targets: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Evaluate the windows on the wide panel, then unpivot by disease, so each panel row is shuffled only once."""
    structs = []
    for disease in diseases:
        fields = [
            expr.alias(name)
            for name, expr in build_targets(CASE_COLUMNS[disease]).items()
        ]
        structs.append(struct(lit(disease).alias("disease"), *fields))
    unpivoted = panel.select(*PANEL_KEY, array(*structs).alias("targets")).select(
        *PANEL_KEY, inline("targets")
    )
    return unpivoted.select(*dict.fromkeys([*SCORE_KEY, *unpivoted.columns]))
