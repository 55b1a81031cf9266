"""Queries on the published risk scores: maps, alerts, explanations, scenarios and audits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from epiloom import __version__
from epiloom.domain import AUDIT_FEATURES, SCORE_KEY
from epiloom.operators.raster.blocks import georeferenced_cells
from epiloom.operators.requests import (
    answer_alert_requests,
    answer_feature_requests,
    answer_scenarios,
    check_requests,
)
from epiloom.operators.risk import (
    ALL_REGIONS,
    DEFAULT_ALERT_ROWS,
    get_active_models,
    add_weekly_change,
    get_current_alerts,
    get_current_scores,
    latest_week,
    leading_drivers,
    list_alerts,
    rank_features,
)
from epiloom.operators.risk_index import score_panel
from epiloom.plans.publishing import export_risk_grid, export_risk_map, publish_alerts
from epiloom.runtime import new_work_dir
from epiloom.sources.tables import read_table


def _load_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_scores(read_table(spark, data_dir, "risk_scores"))


def _load_latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    risk_scores = read_table(spark, data_dir, "risk_scores")
    districts = read_table(spark, data_dir, "districts")
    return get_current_alerts(
        get_current_scores(risk_scores), districts, latest_week(risk_scores)
    )


def risk_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current score with its alert level and week-over-week change.

    One row per district, disease and week. The change is null unless both that week and the immediately preceding
    week have a score.
    """
    changes = add_weekly_change(_load_current_scores(spark, data_dir))
    return changes.select(
        *SCORE_KEY, "risk_score", "alert_level", "change_vs_prev_week"
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features with the largest absolute contribution to each current score.

    One row per score and feature, ranked largest first. Contributions are signed, so features that lower the risk
    are included.
    """
    return leading_drivers(_load_current_scores(spark, data_dir))


def feature_importance_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disease's top 30 features by mean absolute contribution to the current scores.

    Ranks start at 1 within each disease. A feature missing from a score counts as a contribution of 0.
    """
    return rank_features(_load_current_scores(spark, data_dir))


def active_alerts(
    spark: SparkSession,
    data_dir: str,
    level: str | None = None,
    region: str = ALL_REGIONS,
    disease: str | None = None,
    limit: int = DEFAULT_ALERT_ROWS,
) -> DataFrame:
    """Return the latest week's top alerts, with their districts, explanations and week-over-week change.

    Includes known districts at warning level or above, ranked by descending score. Filters use exact matching, and
    ``limit`` must be between 1 and 500.
    """
    return list_alerts(
        _load_latest_alerts(spark, data_dir), level, region, disease, limit
    )


def generate_alerts(
    spark: SparkSession, data_dir: str, week: str | None = None
) -> DataFrame:
    """Write and return alerts for districts whose alert level increased, for one week or all weeks.

    An unchanged or lower level triggers no alert, which avoids sending the same notification every week.
    """
    risk_scores = read_table(spark, data_dir, "risk_scores")
    districts = read_table(spark, data_dir, "districts")
    return publish_alerts(risk_scores, districts, new_work_dir(spark, "alerts"), week)


def risk_map(
    spark: SparkSession,
    data_dir: str,
    week: str = "2024-W10",
    disease: str = "dengue",
    min_risk: float = 0.0,
) -> DataFrame:
    """Export one week's risk map and return each district's properties and serialised GeoJSON Feature.

    One row per known district whose current score is at least ``min_risk``. Raises an error for a nonexistent week
    or an unknown disease.
    """
    risk_scores = read_table(spark, data_dir, "risk_scores")
    districts = read_table(spark, data_dir, "districts")
    path = new_work_dir(spark, "risk-map")
    return export_risk_map(
        risk_scores,
        districts,
        path,
        week,
        f"v{__version__}",
        datetime.now(UTC),
        disease,
        min_risk,
    )


def risk_map_grid(
    spark: SparkSession,
    data_dir: str,
    week: str = "2024-W10",
    disease: str = "dengue",
    min_risk: float = 0.0,
) -> DataFrame:
    """Export one week's risk map as 1 km raster tiles and read back each scored cell's centre and score."""
    risk_scores = read_table(spark, data_dir, "risk_scores")
    districts = read_table(spark, data_dir, "districts")
    path = new_work_dir(spark, "risk-grid")
    version = f"v{__version__}"
    header, tiles = export_risk_grid(
        risk_scores,
        districts,
        path,
        week,
        version,
        datetime.now(UTC),
        disease,
        min_risk,
    )
    cells = georeferenced_cells(header, tiles, resent=False).withColumnRenamed(
        "value", "risk_score"
    )
    return cells.select("x", "y", "risk_score").dropna()


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disease's active model, its logged metrics, and the freshness of its published scores.

    The active model is the four-week classifier from the most recent completed training run, regardless of its
    version or metrics.
    """
    runs = read_table(spark, data_dir, "model_runs")
    risk_scores = read_table(spark, data_dir, "risk_scores")
    return get_active_models(runs, risk_scores)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged request against its endpoint's rules and list any invalid fields.

    One row per request. Only the fields that its endpoint reads are validated, and strings must match exactly.
    """
    validated = check_requests(read_table(spark, data_dir, "api_requests"))
    return validated.select(
        "request_id", "endpoint", "is_valid", "bad_fields", "week_start"
    )


def alert_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged alert request, applying its filters and row limit.

    One row per request and alert, ranked as in ``active_alerts``. Invalid requests produce no rows.
    """
    return answer_alert_requests(
        read_table(spark, data_dir, "api_requests"),
        _load_latest_alerts(spark, data_dir),
    )


def scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid what-if request against the district's latest dengue score.

    The baseline is adjusted in proportion to the changes in deforestation, temperature and rainfall, clamped to 0..1,
    and returned with a two-sentence explanation. This is a heuristic and does not run the model.
    """
    return answer_scenarios(
        read_table(spark, data_dir, "api_requests"),
        _load_current_scores(spark, data_dir),
    )


def feature_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the district's feature vector as of the date in each audit request.

    One row per request, from the latest week starting on or before its date. Unmatched requests are kept, with
    null features.
    """
    requests = read_table(spark, data_dir, "api_requests")
    panel = read_table(spark, data_dir, "district_weeks")
    return answer_feature_requests(
        requests, score_panel(panel, AUDIT_FEATURES), [*AUDIT_FEATURES, "risk_index"]
    )
