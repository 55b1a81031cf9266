"""Publish scores to the risk table, the alert table and the risk map."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epiloom.domain import ALERT_THRESHOLDS, SCORE_KEY, WEEK_COL, Thresholds
from epiloom.functions.alerts import alert_level
from epiloom.functions.weeks import parse_week
from epiloom.operators.raster.rasterise import rasterise_districts
from epiloom.operators.raster.warp import DEFAULT_WARP, WarpSettings
from epiloom.operators.risk import (
    get_current_scores,
    build_map_layer,
    build_escalation_alerts,
)
from epiloom.runtime import materialise
from epiloom.sources.geojson import feature_text, write_feature_lines
from epiloom.sources.storage import (
    overwrite_week_partition,
    replace_where,
    create_df_from_records,
    overwrite_table,
)


def publish_scores(
    score_feed: DataFrame,
    risk_dir: str,
    week: str | None = None,
    thresholds: Thresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Write current scores for one ``YYYY-Www`` week (default: all weeks) to the risk table, and return the table."""
    scores = get_current_scores(score_feed).select(
        *SCORE_KEY, "revision", "run_id", "risk_score"
    )
    return _write_by_week(
        scores.withColumn("alert_level", alert_level("risk_score", thresholds)),
        risk_dir,
        week,
    )


def publish_alerts(
    score_feed: DataFrame,
    districts: DataFrame,
    alerts_dir: str,
    week: str | None = None,
    thresholds: Thresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Write alerts for one ``YYYY-Www`` week (default: all weeks) to the alert table, and return the table."""
    history = (
        score_feed
        if week is None
        else score_feed.filter(col(WEEK_COL) <= parse_week(week))
    )
    return _write_by_week(
        build_escalation_alerts(get_current_scores(history), districts, thresholds),
        alerts_dir,
        week,
    )


def export_risk_map(
    score_feed: DataFrame,
    districts: DataFrame,
    map_dir: str,
    week: str,
    model_version: str,
    generated_at: datetime,
    disease: str = "dengue",
    min_risk: float = 0.0,
    thresholds: Thresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Write one week's map as GeoJSON ``features`` with JSON ``metadata``; return its properties and Features."""
    layer = build_map_layer(
        get_current_scores(score_feed), districts, week, disease, min_risk, thresholds
    )
    properties = [name for name in layer.columns if name not in ("srid", "geometry")]
    features = materialise(
        layer.select(*properties, feature_text(properties).alias("feature"))
    )
    write_feature_lines(features.select("feature"), f"{map_dir}/features")
    _write_metadata(
        score_feed.sparkSession, map_dir, week, disease, model_version, generated_at
    )
    return features


def export_risk_grid(
    score_feed: DataFrame,
    districts: DataFrame,
    map_dir: str,
    week: str,
    model_version: str,
    generated_at: datetime,
    disease: str = "dengue",
    min_risk: float = 0.0,
    grid: WarpSettings = DEFAULT_WARP,
) -> tuple[DataFrame, DataFrame]:
    """Write one week's map as a raster with JSON ``metadata``, and return its stored header and tiles.

    Each cell holds its district's score. ``map_dir`` uses the data directory layout, so the map can be read
    and overlaid like any other raster.
    """
    layer = build_map_layer(
        get_current_scores(score_feed), districts, week, disease, min_risk
    )
    header, tiles = rasterise_districts(layer, "risk_score", grid.srid, grid.cell_size)
    enriched_header = header.withColumns(
        {"variable": lit(f"{disease}_risk"), "obs_date": lit(parse_week(week))}
    )
    stored_tiles = overwrite_table(tiles, f"{map_dir}/raster_tiles.parquet")
    stored_header = overwrite_table(enriched_header, f"{map_dir}/rasters.parquet")
    _write_metadata(
        score_feed.sparkSession, map_dir, week, disease, model_version, generated_at
    )
    return stored_header, stored_tiles


def _write_by_week(df: DataFrame, table_dir: str, week: str | None) -> DataFrame:
    if week is None:
        return replace_where(df, table_dir, [WEEK_COL], lit(True))
    return overwrite_week_partition(df, table_dir, parse_week(week))


def _write_metadata(
    spark: SparkSession,
    map_dir: str,
    week: str,
    disease: str,
    model_version: str,
    generated_at: datetime,
) -> None:
    record = {
        "week": week,
        "disease": disease,
        "model_version": model_version,
        "generated_at": generated_at.isoformat(),
    }
    metadata = create_df_from_records(
        spark, [record], ", ".join(f"{name} string" for name in record)
    )
    metadata.write.mode("overwrite").json(f"{map_dir}/metadata")
