"""Panel features and the composite risk index."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from epiloom.domain import PANEL_KEY
from epiloom.functions.alerts import alert_level, get_top_driver_names
from epiloom.operators.features import (
    add_case_features,
    add_climate_features,
    add_landuse_features,
    add_satellite_features,
)
from epiloom.operators.risk import latest_week, rank_districts_by_risk
from epiloom.operators.risk_index import (
    RAW_SCORE_COLUMNS,
    score_panel,
    weighted_components,
)
from epiloom.plans.feature_runs import (
    build_feature_matrix,
    run_disease_features,
    update_feature_week,
)
from epiloom.runtime import new_work_dir
from epiloom.sources.tables import read_table


def _select_added_features(
    add: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Apply ``add`` to the panel and return only the key columns and the added columns."""
    panel = read_table(spark, data_dir, "district_weeks")
    return add(panel).drop(*set(panel.columns) - set(PANEL_KEY))


def climate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and rainfall lags, cumulative rainfall, anomaly, dry spells and vapour pressure deficit.

    One row per panel row. Vectors take weeks to breed, so lagged weather is the strongest predictor of future
    cases.
    """
    return _select_added_features(add_climate_features, spark, data_dir)


def satellite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vegetation trend and anomalies, surface-water change and cumulative forest loss.

    One row per panel row. These features capture changes in vector habitat: vegetation, temperature, water and
    recent deforestation.
    """
    return _select_added_features(add_satellite_features, spark, data_dir)


def epi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case lags, incidence and moving averages for dengue, malaria and leptospirosis.

    One row per panel row. Incidence is per 100,000 people so that districts of different sizes are comparable, and
    is null where the population is zero.
    """
    return _select_added_features(add_case_features, spark, data_dir)


def landuse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest-farm edge index, human pressure and social vulnerability.

    One row per panel row. Vulnerability combines poverty, piped water, literacy and distance to healthcare, scaled
    relative to the whole table. A feature is null if any of its inputs is missing.
    """
    return _select_added_features(add_landuse_features, spark, data_dir)


def composite_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four component scores and the risk index for each district and week.

    Climate, habitat, case burden and social vulnerability are each scaled to 0..1 between their exact 2nd and 98th
    percentiles, and weighted 0.30, 0.25, 0.25 and 0.20. The index needs no model, and is null if any score is null.
    """
    return score_panel(read_table(spark, data_dir, "district_weeks")).drop(
        *RAW_SCORE_COLUMNS
    )


def risk_index_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk index and its raw scores, scaling by approximate percentiles from a single-pass sketch.

    The scaling bounds have a rank error of at most 0.01%. This avoids the extra passes of ``composite_risk_index``
    on a very large panel.
    """
    return score_panel(read_table(spark, data_dir, "district_weeks"), exact=False)


def top_risk_districts(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the districts with the highest risk index in the latest week.

    Rows are ranked from 1 and include the name, region and alert level. No risk threshold is applied, so districts
    can be prioritised even in a low-risk week.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    return rank_districts_by_risk(
        score_panel(panel), districts, latest_week(panel), count
    )


def risk_index_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district-week whose risk index reaches an alert level, with its top contributing components."""
    scored = score_panel(read_table(spark, data_dir, "district_weeks"))
    contributions = [
        struct(lit(name).alias("feature"), contribution.alias("contribution"))
        for name, contribution in weighted_components(scored.columns).items()
    ]
    return scored.select(
        *PANEL_KEY,
        "risk_index",
        alert_level("risk_index").alias("alert_level"),
        get_top_driver_names(array(*contributions)).alias("top_drivers"),
    ).filter(col("alert_level").isNotNull())


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with all features, hot-spot statistics and the risk index, excluding each district's first row.

    Use this table for exploration or to train additional models. District codes with no boundary keep their rows,
    with null hot-spot columns.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    return build_feature_matrix(panel, districts)


def single_disease_feature_run(
    spark: SparkSession, data_dir: str, disease: str = "dengue"
) -> DataFrame:
    """Return the feature table for one disease, as written and validated by ``run_disease_features``.

    One row per panel row, with all panel columns. Case features and the case burden component of the index use only
    the given disease.
    """
    output_dir = new_work_dir(spark, "features")
    return run_disease_features(
        spark, f"{data_dir}/district_weeks.parquet", output_dir, disease
    )


def feature_week_update(
    spark: SparkSession,
    data_dir: str,
    weeks: Sequence[str] = ("2024-W09", "2024-W10", "2024-W10"),
) -> DataFrame:
    """Incrementally load the given weeks into a new feature table and return its features.

    Each week is computed from the history up to that week, so stored rows are point-in-time correct and unaffected
    by later weeks. Rerunning a week overwrites its rows.
    """
    table_dir = new_work_dir(spark, "feature-table")

    def apply_weekly_updates(panel: DataFrame) -> DataFrame:
        return [update_feature_week(panel, table_dir, week) for week in weeks][-1]

    return _select_added_features(apply_weekly_updates, spark, data_dir)
