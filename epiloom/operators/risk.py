"""Queries on the risk table: alert levels, weekly changes, alerts, map layers and score drivers.

Unless stated otherwise, ``scores`` is the output of ``get_current_scores``. It has one row per district,
disease and week, so the size of each time series is bounded by the number of weeks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from epiloom.domain import (
    ALERT_THRESHOLDS,
    DISEASES,
    DISTRICT_COL,
    REGIONS,
    SCORE_KEY,
    TOP_FEATURE_COUNT,
    WEEK_COL,
    Thresholds,
    require_between,
    require_one_of,
)
from epiloom.functions.alerts import (
    TOP_DRIVER_COUNT,
    alert_level,
    filter_complete_drivers,
    alert_level_name,
    alert_level_rank,
    get_top_driver_names,
    get_top_drivers,
)
from epiloom.functions.numeric import nan_to_null
from epiloom.functions.weeks import parse_week
from epiloom.primitives.columns import nan_as_null
from epiloom.primitives.revisions import get_latest_per_key
from epiloom.runtime import materialise

ALL_REGIONS = "all"
DEFAULT_ALERT_ROWS = 50
MAX_ALERT_ROWS = 500

# Round computed values to this many decimals for ranking, so floating-point summation order cannot reorder ties.
_RANKING_DECIMALS = 9


def get_current_scores(feed: DataFrame) -> DataFrame:
    """Return the latest revision of each published score, even if that revision's value is missing."""
    return nan_as_null(get_latest_per_key(feed, SCORE_KEY, "revision"))


def add_weekly_change(
    scores: DataFrame, thresholds: Thresholds = ALERT_THRESHOLDS
) -> DataFrame:
    """Add ``alert_level`` and ``change_vs_prev_week``. The change is null if the previous week has no score."""
    window = _weekly_window()
    is_consecutive_week = datediff(WEEK_COL, lag(WEEK_COL).over(window)) == 7
    change = when(
        is_consecutive_week, col("risk_score") - lag("risk_score").over(window)
    )
    return scores.withColumns(
        {
            "alert_level": alert_level("risk_score", thresholds),
            "change_vs_prev_week": change,
        }
    )


def find_level_escalations(
    scores: DataFrame, thresholds: Thresholds = ALERT_THRESHOLDS
) -> DataFrame:
    """Return rows whose ``alert_level`` exceeds ``previous_level``, the level in the series' previous scored week."""
    rank = alert_level_rank("risk_score", thresholds)
    return (
        scores.filter(col("risk_score").isNotNull())
        .withColumn("_previous", lag(rank, default=0).over(_weekly_window()))
        .filter(rank > col("_previous"))
        .withColumns(
            {
                "alert_level": alert_level_name(rank),
                "previous_level": alert_level_name(col("_previous")),
            }
        )
        .drop("_previous")
    )


def build_escalation_alerts(
    scores: DataFrame, districts: DataFrame, thresholds: Thresholds = ALERT_THRESHOLDS
) -> DataFrame:
    """Enrich ``find_level_escalations`` output with the top drivers and, where known, the district name and region."""
    escalations = find_level_escalations(scores, thresholds).join(
        _select_district_names(districts), DISTRICT_COL, "left"
    )
    detail_cols = (
        "district_name",
        "region",
        "risk_score",
        "alert_level",
        "previous_level",
    )
    return escalations.select(
        *SCORE_KEY, *detail_cols, get_top_driver_names("drivers").alias("top_drivers")
    )


def latest_week(df: DataFrame) -> Column:
    """Return the latest week in the DataFrame as a scalar subquery."""
    return df.agg(F.max(WEEK_COL)).scalar()


def get_current_alerts(
    scores: DataFrame,
    districts: DataFrame,
    week: Column,
    thresholds: Thresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Return alerts for known districts at warning level or above in the given week.

    Only scores from that week and the previous one are shuffled.
    """
    return (
        add_weekly_change(
            scores.filter(col(WEEK_COL).between(date_sub(week, 7), week)), thresholds
        )
        .filter((col(WEEK_COL) == week) & (col("risk_score") >= thresholds["warning"]))
        .join(_select_district_names(districts), DISTRICT_COL)
        .select(
            DISTRICT_COL,
            "district_name",
            "region",
            "disease",
            WEEK_COL,
            "risk_score",
            "alert_level",
            get_top_driver_names("drivers").alias("top_drivers"),
            "change_vs_prev_week",
        )
    )


def alert_order() -> list[Column]:
    """Return the sort order for all alert lists: score descending, then district and disease."""
    return [desc("risk_score"), asc(DISTRICT_COL), asc("disease")]


def list_alerts(
    alerts: DataFrame,
    level: str | None = None,
    region: str = ALL_REGIONS,
    disease: str | None = None,
    limit: int = DEFAULT_ALERT_ROWS,
) -> DataFrame:
    """Return the top alerts from ``get_current_alerts`` that match the filters exactly, with rank in ``position``."""
    require_one_of("level", level, (None, *ALERT_THRESHOLDS))
    require_one_of("region", region, (*REGIONS, ALL_REGIONS))
    require_one_of("disease", disease, (None, *DISEASES))
    require_between("limit", limit, 1, MAX_ALERT_ROWS)
    for col_name, filter_value in {
        "alert_level": level,
        "region": region,
        "disease": disease,
    }.items():
        if filter_value not in (None, ALL_REGIONS):
            alerts = alerts.filter(col(col_name) == filter_value)
    return _top_n(alerts, alert_order(), limit)


def rank_districts_by_risk(
    risk_indices: DataFrame, districts: DataFrame, week: Column, limit: int = 10
) -> DataFrame:
    """Return the districts with the highest ``risk_index`` in the given week, with rank in ``position``."""
    candidates = risk_indices.filter(
        (col(WEEK_COL) == week) & col("risk_index").isNotNull()
    )
    order = [F.round("risk_index", _RANKING_DECIMALS).desc(), asc(DISTRICT_COL)]
    return (
        _top_n(candidates.select(DISTRICT_COL, WEEK_COL, "risk_index"), order, limit)
        .join(_select_district_names(districts), DISTRICT_COL, "left")
        .select(
            "position", DISTRICT_COL, "district_name", "region", WEEK_COL, "risk_index"
        )
        .withColumn("alert_level", alert_level("risk_index"))
        .orderBy("position")
    )


def build_map_layer(
    scores: DataFrame,
    districts: DataFrame,
    week: str,
    disease: str,
    min_risk: float,
    thresholds: Thresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Return map properties, then ``srid`` and ``geometry``, for districts scoring at least ``min_risk`` in a week."""
    week_start = parse_week(week)
    require_one_of("disease", disease, DISEASES)
    require_between("min_risk", min_risk, 0, 1)
    filtered = scores.filter(
        (col(WEEK_COL) == week_start)
        & (col("disease") == disease)
        & (col("risk_score") >= min_risk)
    )
    return districts.join(filtered, DISTRICT_COL).select(
        DISTRICT_COL,
        "district_name",
        "disease",
        lit(week).alias("week"),
        "risk_score",
        alert_level("risk_score", thresholds).alias("alert_level"),
        get_top_driver_names("drivers").alias("top_drivers"),
        "srid",
        "geometry",
    )


def leading_drivers(scores: DataFrame, limit: int = TOP_DRIVER_COUNT) -> DataFrame:
    """Explode each score's top contributing features into one row per feature."""
    ranked = scores.select(
        *SCORE_KEY,
        posexplode(get_top_drivers("drivers", limit)).alias("place", "entry")
    )
    return ranked.select(
        *SCORE_KEY,
        (col("place") + 1).alias("position"),
        "entry.feature",
        "entry.contribution"
    )


def rank_features(scores: DataFrame, limit: int = TOP_FEATURE_COUNT) -> DataFrame:
    """Rank each disease's features by mean absolute contribution; a feature missing from a score counts as 0."""
    drivers = scores.select(
        "disease",
        posexplode(filter_complete_drivers("drivers")).alias("place", "entry"),
    )
    agg_exprs = F.sum(F.abs("entry.contribution")).alias("total"), count_if(
        col("place") == 0
    ).alias("listed_first")
    totals = materialise(drivers.groupBy("disease", "entry.feature").agg(*agg_exprs))
    # Each score with drivers has exactly one at index 0, so summing listed_first counts those scores.
    # The result has one row per disease and is safe to broadcast.
    score_counts = totals.groupBy("disease").agg(
        F.sum("listed_first").alias("explained")
    )
    window = Window.partitionBy("disease").orderBy(
        F.round("importance", _RANKING_DECIMALS).desc(), "feature"
    )
    return (
        totals.join(broadcast(score_counts), "disease")
        .withColumn("importance", col("total") / col("explained"))
        .select(
            "disease",
            row_number().over(window).alias("position"),
            "feature",
            "importance",
        )
        .filter(col("position") <= limit)
    )


def get_active_models(
    runs: DataFrame, feed: DataFrame, horizon_weeks: int = 4
) -> DataFrame:
    """Return each disease's latest finished classifier, with freshness and coverage over all ``feed`` revisions."""
    is_finished_classifier = (col("status") == "finished") & (
        col("task") == "classification"
    )
    run = struct(
        "trained_on",
        "run_id",
        "model_version",
        nan_to_null("oof_auc_roc").alias("oof_auc_roc"),
    )
    active_runs = (
        runs.filter(is_finished_classifier & (col("horizon_weeks") == horizon_weeks))
        .groupBy("disease")
        .agg(F.max(run).alias("run"))
        .select(
            "disease",
            "run.run_id",
            "run.model_version",
            "run.trained_on",
            "run.oof_auc_roc",
        )
    )
    freshness = feed.groupBy("disease").agg(
        F.max(WEEK_COL).alias("latest_week"),
        F.max("published_at").alias("last_published_at"),
    )
    # Safe to broadcast: there is only one active run per disease.
    coverage = (
        feed.join(broadcast(active_runs), ["disease", "run_id"], "left_semi")
        .groupBy("disease")
        .agg(count_distinct(DISTRICT_COL).alias("districts_scored"))
    )
    return (
        active_runs.join(freshness, "disease", "left")
        .join(coverage, "disease", "left")
        .fillna({"districts_scored": 0})
    )


def _weekly_window() -> WindowSpec:
    return Window.partitionBy(DISTRICT_COL, "disease").orderBy(WEEK_COL)


def _select_district_names(districts: DataFrame) -> DataFrame:
    return districts.select(DISTRICT_COL, "district_name", "region")


def _top_n(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with rank in ``position``.

    Each task selects its own top rows before they are merged, so the unpartitioned window sees at most ``limit`` rows.
    """
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("position"), *df.columns
    )
