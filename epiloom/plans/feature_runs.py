"""Feature jobs that read the panel: the full feature matrix, single-disease runs and single-week updates."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from epiloom.domain import (
    CASE_COLUMNS,
    CLIMATE_COLUMNS,
    DISEASES,
    PANEL_KEY,
    WEEK_COL,
    require_one_of,
)
from epiloom.functions.numeric import sum_columns
from epiloom.functions.series import series_lead, series_row_number
from epiloom.functions.weeks import in_date_range, parse_week
from epiloom.models.design import add_features
from epiloom.operators.features import (
    add_panel_features,
    drop_warm_up,
    short_range_features,
)
from epiloom.operators.impute import impute
from epiloom.operators.quality import summarise_panel
from epiloom.operators.risk_index import (
    RAW_SCORE_COLUMNS,
    add_raw_scores,
    add_risk_index,
    scale_raw_scores,
    compute_scaling_limits,
)
from epiloom.operators.spatial.hotspots import (
    add_spatial_lags,
    compute_hotspot_statistics,
)
from epiloom.plans.validation import write_quality_reports
from epiloom.primitives.columns import nan_as_null, numeric_columns
from epiloom.runtime import materialise
from epiloom.settings import DEFAULT_SETTINGS, NO_IMPUTATION, Settings
from epiloom.sources.storage import (
    overwrite_week_partition,
    create_df_from_records,
    overwrite_table,
    work_table,
)
from epiloom.sources.tables import read_parquet_recursive

logger = logging.getLogger(__name__)

# Lags are null at the start of every series, so a feature table may have more missing values than a source table.
MAX_MISSING_FEATURES = 0.20


def build_feature_matrix(
    panel: DataFrame,
    districts: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    hotspot_column: str = "dengue_cases",
    trim_each_district: bool = True,
) -> DataFrame:
    """Build all features and the risk index, plus hotspot statistics if boundaries are given.

    Warm-up rows, in which every lag is still null, are dropped (see ``drop_warm_up``).
    """

    def build_matrix(df: DataFrame) -> DataFrame:
        features = add_risk_index(
            add_panel_features(df, settings.features), settings.index_weights
        )
        return drop_warm_up(
            features, min(settings.features.lags_weeks, default=0), trim_each_district
        )

    if districts is None or hotspot_column not in panel.columns:
        return build_matrix(panel)
    # Join the statistics before the features widen the rows. Collecting one array per key prevents join fan-out.
    hotspots = compute_hotspot_statistics(
        panel, districts, hotspot_column, settings.contiguity
    )
    stats_struct = struct(*hotspots.drop(*PANEL_KEY).columns)
    stats_by_key = hotspots.groupBy(*PANEL_KEY).agg(
        collect_list(stats_struct).alias("_hot")
    )
    matrix = build_matrix(panel.join(stats_by_key, PANEL_KEY, "left"))
    return matrix.select(
        *PANEL_KEY, *matrix.drop(*PANEL_KEY, "_hot").columns, inline_outer("_hot")
    )


def add_chosen_features(
    panel: DataFrame,
    features: Sequence[str],
    districts: DataFrame | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add any ``features`` missing from the panel, building only the required feature families.

    Supports model features, any feature matrix column and ``<panel column>_spatial_lag``. Spatial features
    require ``districts``. Raises an error if a feature cannot be built.
    """
    missing_features = set(features) - set(panel.columns)
    df = panel
    cols_to_lag = [
        name for name in panel.columns if f"{name}_spatial_lag" in missing_features
    ]
    if cols_to_lag and districts is not None:
        lags = add_spatial_lags(
            panel.select(*PANEL_KEY, *cols_to_lag),
            districts,
            cols_to_lag,
            settings.contiguity,
        )
        df = df.join(lags.drop("neighbours", *cols_to_lag), PANEL_KEY)
    if (
        any(name.startswith("moran_") for name in missing_features)
        and districts is not None
    ):
        hotspots = compute_hotspot_statistics(
            panel, districts, rule=settings.contiguity
        )
        df = df.join(hotspots.drop("dengue_cases_spatial_lag"), PANEL_KEY)
    if missing_features & _index_columns(settings):
        df = add_risk_index(
            add_panel_features(df, settings.features), settings.index_weights
        )
    return add_features(df, features, settings.features)


def run_imputation(
    panel: DataFrame, output_dir: str, method: str = "bayesian_mice"
) -> DataFrame:
    """Impute every numeric column, then write and return the ``panel`` with each row's original missing-value count.

    The percentage of numeric values still missing is logged and written to ``reports/missing``. ``output_dir``
    must not already contain a panel.
    """
    spark = panel.sparkSession
    columns = numeric_columns(panel)
    null_count = sum_columns(isnull(name).cast("int") for name in columns)
    impute(
        nan_as_null(panel).withColumn("filled_cells", null_count), method, columns
    ).write.parquet(f"{output_dir}/panel")
    imputed = spark.read.parquet(f"{output_dir}/panel")
    missing_pct = imputed.agg(100 * avg(null_count) / len(columns)).first()[0] or 0.0
    report = create_df_from_records(
        spark,
        [{"method": method, "missing_pct": missing_pct}],
        "method string, missing_pct double",
    )
    report.write.parquet(f"{output_dir}/reports/missing")
    logger.info(
        "After %s, %.2f%% of the numeric values are missing", method, missing_pct
    )
    return imputed


def run_feature_matrix(
    panel: DataFrame,
    districts: DataFrame | None,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Impute missing climate values if configured, then write the feature ``matrix`` and its quality ``reports``."""
    if settings.imputation != NO_IMPUTATION:
        climate_cols = [name for name in CLIMATE_COLUMNS if name in panel.columns]
        panel = work_table(impute(panel, settings.imputation, climate_cols))
    matrix = overwrite_table(
        build_feature_matrix(panel, districts, settings), f"{output_dir}/matrix"
    )
    write_quality_reports(matrix, f"{output_dir}/reports", MAX_MISSING_FEATURES)
    return matrix


def run_disease_features(
    spark: SparkSession,
    panel_path: str,
    output_dir: str,
    disease: str = "dengue",
    first: date | None = None,
    last: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and write one disease's ``features`` table and ``reports`` from all files under ``panel_path``.

    The schema of the input files determines which features can be built.
    """
    require_one_of("disease", disease, DISEASES)
    panel = read_parquet_recursive(spark, panel_path).withColumn(
        WEEK_COL, col(WEEK_COL).cast("date")
    )
    disease_settings = replace(
        settings.features, cases={disease: CASE_COLUMNS[disease]}
    )
    features = add_panel_features(
        panel.filter(in_date_range(WEEK_COL, first, last)), disease_settings
    )
    feature_table = overwrite_table(
        add_risk_index(features, settings.index_weights), f"{output_dir}/features"
    )
    write_quality_reports(feature_table, f"{output_dir}/reports", MAX_MISSING_FEATURES)
    summary = overwrite_table(
        summarise_panel(feature_table), f"{output_dir}/reports/summary"
    ).first()
    logger.info("Wrote %d rows of %d columns for %d districts", *summary)
    return feature_table


def filter_through_week(panel: DataFrame, week: str) -> DataFrame:
    """Filter the panel to rows up to and including a ``YYYY-Www`` week."""
    return panel.filter(col(WEEK_COL) <= parse_week(week))


@dataclass(frozen=True)
class FeatureWeek:
    """One week's materialised ``rows``, including all history-dependent features.

    The feature table's ``columns``, the feature matrix and the model inputs are all derived from these rows, so
    window functions run over the history once for all three, and spatial features are computed for this week only.
    """

    rows: DataFrame
    columns: Sequence[str]
    model_features: Sequence[str]
    settings: Settings

    @classmethod
    def build(
        cls,
        panel: DataFrame,
        week: str,
        settings: Settings = DEFAULT_SETTINGS,
        model_features: Sequence[str] = (),
    ) -> "FeatureWeek":
        """Compute point-in-time features for a ``YYYY-Www`` week, with no leakage from later weeks.

        Anomalies and the index's scaling limits depend on the entire history, so it is read in full. A single pass
        retains every week's raw scores, for scaling, and the last few rows of each series with the ``model_features``.
        Lags and other short-range features are then computed from those recent rows only.
        """
        features = add_panel_features(
            filter_through_week(panel, week), settings.features
        )
        history = add_raw_scores(features).withColumn("_position", series_row_number())
        if temporal_features := [
            name
            for name in model_features
            if not _is_cross_district_feature(name, settings)
        ]:
            history = add_features(history, temporal_features, settings.features)
        short_range_exprs, lookback = short_range_features(
            panel.columns, settings.features
        )
        target_week = lit(parse_week(week))
        feature_cols = history.drop(*RAW_SCORE_COLUMNS).columns
        retained_cols = [name for name in feature_cols if name not in short_range_exprs]
        in_lookback = (
            coalesce(series_lead(WEEK_COL, lookback), target_week) == target_week
        )
        scored = materialise(
            history.withColumn(
                "recent", when(in_lookback, struct(*retained_cols))
            ).drop(*feature_cols)
        )
        limits = compute_scaling_limits(scored)
        # Temporarily replace the week with the row number, so rows of the same week keep their first-pass order.
        week_rows = (
            scored.filter(isnotnull("recent"))
            .select("*", "recent.*")
            .withColumn(WEEK_COL, col("_position"))
            .withColumns(short_range_exprs)
            .withColumn(WEEK_COL, col("recent")[WEEK_COL])
            .filter(col(WEEK_COL) == target_week)
            .drop("recent")
        )
        with_risk_index = scale_raw_scores(week_rows, limits, settings.index_weights)
        index_cols = [
            name
            for name in scale_raw_scores(scored, limits).columns
            if name not in scored.columns
        ]
        non_index_cols = [name for name in feature_cols if name not in index_cols]
        columns = list(dict.fromkeys([*features.columns, *index_cols]))
        return cls(
            with_risk_index.select(*non_index_cols, *index_cols),
            columns,
            model_features,
            settings,
        )

    def features(self) -> DataFrame:
        """Return every row of the week with the four feature families and the risk index."""
        return self.rows.select(*self.columns)

    def matrix(self, districts: DataFrame) -> DataFrame:
        """Return the equivalent of ``build_feature_matrix`` for this week."""
        after_warm_up = self.rows.filter(
            col("_position") > min(self.settings.features.lags_weeks, default=0)
        )
        hotspots = compute_hotspot_statistics(
            self.rows, districts, rule=self.settings.contiguity
        )
        return after_warm_up.select(*self.columns).join(hotspots, PANEL_KEY, "left")

    def model_inputs(self, districts: DataFrame | None) -> DataFrame:
        """Return this week's panel keys and ``model_features``, as built by ``add_chosen_features``."""
        features = add_chosen_features(
            self.rows, self.model_features, districts, self.settings
        )
        return features.select(*PANEL_KEY, *self.model_features)


def _is_cross_district_feature(feature: str, settings: Settings) -> bool:
    return (
        feature.startswith("moran_")
        or feature.endswith("_spatial_lag")
        or feature in _index_columns(settings)
    )


def _index_columns(settings: Settings) -> set[str]:
    return {
        "risk_index",
        *[f"{component}_score" for component in settings.index_weights],
    }


def update_feature_week(
    panel: DataFrame,
    features_dir: str,
    week: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite one week's partition of the feature table with point-in-time features, and return the table."""
    return overwrite_week_partition(
        FeatureWeek.build(panel, week, settings).features(),
        features_dir,
        parse_week(week),
    )
