from datetime import date, timedelta

from pyspark.sql.functions import col

from epiloom.domain import WEEK_COL
from epiloom.operators.features import add_panel_features
from epiloom.operators.risk_index import add_risk_index
from epiloom.plans import feature_runs
from epiloom.runtime import materialise
from tests.support import get_physical_plan


def test_single_week_matches_full_recompute_without_lagging_all_history(
    spark, monkeypatch
):
    monday = date(2024, 3, 4)
    weeks_ago = {
        "long": range(40),
        "gaps": range(0, 60, 3),
        "short": [0, 1],
        "ended": [2, 3],
        "twice": [*range(9)] * 2,
    }
    rows = [
        (
            district,
            monday - timedelta(weeks=lag),
            20.0 + lag % 7,
            None if lag == 12 else lag % 5 * 1.0,
            lag / 64,
            lag,
        )
        for district, lags in weeks_ago.items()
        for lag in lags
    ]
    measures_ddl = (
        "temp_mean_c double, precip_mm double, ndvi_mean double, dengue_cases bigint"
    )
    panel = spark.createDataFrame(
        rows, f"ubigeo string, {WEEK_COL} date, {measures_ddl}"
    )
    plans = []

    def spy_materialise(history_df):
        plans.append(get_physical_plan(history_df))
        return materialise(history_df)

    monkeypatch.setattr(feature_runs, "materialise", spy_materialise)
    actual = feature_runs.FeatureWeek.build(panel, "2024-W10").features()
    expected = add_risk_index(add_panel_features(panel)).filter(col(WEEK_COL) == monday)
    assert sorted(map(str, actual.collect())) == sorted(map(str, expected.collect()))
    assert "lag(temp_mean_c" not in plans[0]
