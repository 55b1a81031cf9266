"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from epiloom.domain import DISEASES, DOMAINS, MAX_HORIZON_WEEKS
from epiloom.models.store import MODEL_VERSION, load_models, model_dir
from epiloom.models.tuning import QUICK_BUDGET, QUICK_TREE_SETTINGS
from epiloom.operators.impute import IMPUTATION_METHODS
from epiloom.operators.metrics import PUBLISHED_HORIZON_WEEKS
from epiloom.plans.feature_runs import (
    run_disease_features,
    run_feature_matrix,
    run_imputation,
    update_feature_week,
)
from epiloom.plans.forecasting import store_forecasts, train_forecasters
from epiloom.plans.ingest import (
    export_boundaries,
    land_sources,
    load_map_features,
    merge_case_reports,
    reproject_layer,
)
from epiloom.plans.panel_build import build_integrated_panel, build_panel
from epiloom.plans.panel_upkeep import update_panel
from epiloom.plans.publishing import (
    export_risk_grid,
    export_risk_map,
    publish_alerts,
    publish_scores,
)
from epiloom.plans.raster_etl import run_raster_etl
from epiloom.plans.training import (
    TrainingPlan,
    search_model,
    train_calibrated_classifier,
    train_ensemble,
)
from epiloom.plans.weekly_refresh import (
    audit_scores,
    publish_explained_scores,
    refresh_week,
    run_week_from_sources,
    store_auditable_scores,
)
from epiloom.queries.catalog import QUERIES
from epiloom.runtime import build_session
from epiloom.settings import DEFAULT_SETTINGS, Settings, load_settings
from epiloom.sources.storage import exists
from epiloom.sources.tables import read_table_stream, read_table
from epiloom.streaming.cases import start_case_counts
from epiloom.streaming.scores import start_alert_crossings, start_current_risk
from epiloom.streaming.stations import start_station_quality
from epiloom.streaming.tiles import start_zonal_statistics

# Source table for each streaming job.
STREAM_TABLES = {
    "alerts": "risk_scores",
    "current-risk": "risk_scores",
    "case-counts": "case_reports",
    "station-quality": "station_readings",
    "zonal-statistics": "raster_tiles",
}

# ``add_argument`` keyword arguments for every CLI option.
OPTIONS = {
    "config": {"help": "TOML file of settings"},
    "data": {"help": "folder of the source tables"},
    "output": {"help": "folder to write to"},
    "models-dir": {"help": "folder of the saved models and their run table"},
    "first": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "last": {"type": date.fromisoformat, "help": "last day, as YYYY-MM-DD"},
    "week": {"help": "ISO week, as YYYY-Www"},
    "domains": {"nargs": "+", "choices": DOMAINS, "default": DOMAINS},
    "disease": {"choices": DISEASES, "default": "dengue"},
    "diseases": {
        "nargs": "+",
        "choices": DISEASES,
        "help": "by default those of the settings",
    },
    "horizons": {
        "nargs": "+",
        "type": int,
        "help": "weeks ahead; by default those of the settings",
    },
    "horizon": {
        "type": int,
        "default": MAX_HORIZON_WEEKS,
        "help": "the last week ahead to forecast",
    },
    "target": {
        "default": "outbreak_label",
        "help": "outbreak_label, cases_tH or incidence_tH; H may be a number",
    },
    "features": {
        "nargs": "+",
        "help": "columns to learn from; by default those of the settings",
    },
    "gap-policy": {
        "action": "store_true",
        "help": "apply the missing-data policy before training",
    },
    "quick": {"action": "store_true", "help": "fit small models in about a minute"},
    "integrated": {
        "action": "store_true",
        "help": "add the columns that come from rasters and map layers",
    },
    "min-risk": {
        "type": float,
        "default": 0.0,
        "help": "leave out districts below this score",
    },
    "model-version": {"default": MODEL_VERSION, "help": "version of the models"},
    "format": {
        "choices": ("geojson", "grid"),
        "default": "geojson",
        "help": "district features or raster tiles",
    },
    "panel": {"help": "file or folder tree of the panel"},
    "source": {"help": "file or folder of GeoJSON FeatureCollections"},
    "srid": {
        "type": int,
        "help": "EPSG code of the target UTM zone; by default that of the settings' grid",
    },
    "method": {
        "choices": IMPUTATION_METHODS,
        "default": "bayesian_mice",
        "help": "how missing values are filled",
    },
    "stop-after": {"type": int, "help": "decide only this many trials for now"},
    "landing": {"help": "folder in which the stream's files land"},
    "every": {"help": 'keep running at this interval, such as "1 minute"'},
    "files-per-batch": {
        "type": int,
        "help": "by default a batch takes all that has landed",
    },
    "accept-disorder": {
        "action": "store_true",
        "help": "list scores that arrive out of order instead of stopping",
    },
    "stream": {"choices": STREAM_TABLES},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
}


def _run_ingest(spark: SparkSession, args: Namespace, _: Settings) -> None:
    """Ingest source data for a date range into the raw zone."""
    ingest_summary = land_sources(
        spark, args.data, args.output, args.first, args.last, args.domains
    )
    ingest_summary.groupBy("domain", "source").sum("row_count").show()


def _run_merge_reports(spark: SparkSession, args: Namespace, _: Settings) -> None:
    """Upsert a batch of case reports into the table of latest revisions."""
    merge_case_reports(read_table(spark, args.data, "case_reports"), args.output)


def _run_vectors(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Export projected boundaries, load valid map features and quarantine invalid ones."""
    export_boundaries(
        read_table(spark, args.data, "districts"), args.output, settings.grid.srid
    )
    load_map_features(
        read_table(spark, args.data, "map_features"), f"{args.output}/map_features"
    )


def _run_reproject_layer(
    spark: SparkSession, args: Namespace, settings: Settings
) -> None:
    """Reproject GeoJSON FeatureCollections of any size to a UTM zone."""
    reproject_layer(spark, args.source, args.output, args.srid or settings.grid.srid)


def _run_rasters(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Warp new rasters and compute zonal statistics by district."""
    warped_dir = f"{args.output}/warped"
    statistics_dir = f"{args.output}/statistics"
    filters = args.first, args.last, args.domains
    run_raster_etl(
        spark,
        args.data,
        warped_dir,
        statistics_dir,
        *filters,
        settings.grid,
        f"{args.output}/masks",
    )


def _run_panel(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Build the dense weekly panel from the raw sources."""
    if args.integrated:
        build_integrated_panel(
            spark, args.data, args.output, args.first, args.last, settings.grid
        )
    else:
        build_panel(spark, args.data, args.output, args.first, args.last)


def _run_update_panel(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Incrementally update the stored integrated panel through a given week, using data received since the last run."""
    update_panel(spark, args.data, args.output, args.week, args.first, settings.grid)


def _run_impute(spark: SparkSession, args: Namespace, _: Settings) -> None:
    """Impute all numeric panel columns and report the fraction of values still missing."""
    run_imputation(
        read_table(spark, args.data, "district_weeks"), args.output, args.method
    )


def _run_features(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Build, write and validate the feature table for one disease."""
    run_disease_features(
        spark, args.panel, args.output, args.disease, args.first, args.last, settings
    )


def _run_matrix(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Build, write and validate the full feature matrix, including hot spots and the risk index."""
    panel = read_table(spark, args.data, "district_weeks")
    districts = read_table(spark, args.data, "districts")
    run_feature_matrix(panel, districts, args.output, settings)


def _run_feature_week(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Overwrite one week of the feature table."""
    update_feature_week(
        read_table(spark, args.data, "district_weeks"), args.output, args.week, settings
    )


def _build_training_plans(args: Namespace, settings: Settings) -> list[TrainingPlan]:
    """Build one training plan per disease and horizon."""
    budget = QUICK_BUDGET if args.quick else settings.budget
    plans = {}
    for disease, horizon in product(
        args.diseases or settings.diseases, args.horizons or settings.horizons_weeks
    ):
        plan = TrainingPlan(
            disease,
            args.target,
            horizon,
            args.features or settings.model_features or None,
            budget,
            settings.folds,
            settings.block_km,
            gap_policy=args.gap_policy or settings.gap_policy,
        )
        plans[disease, plan.horizon] = plan
    return list(plans.values())


def _run_search(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run or resume the tree hyperparameter search for each disease and horizon, and show the trials."""
    panel = read_table(spark, args.data, "district_weeks")
    districts = read_table(spark, args.data, "districts")
    for plan in _build_training_plans(args, settings):
        trials = search_model(
            panel, districts, args.models_dir, plan, settings, args.stop_after
        )
        trials.orderBy("trial").show(plan.budget.trials)


def _run_train(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Tune, evaluate and save an ensemble for each disease and horizon."""
    panel = read_table(spark, args.data, "district_weeks")
    districts = read_table(spark, args.data, "districts")
    for plan in _build_training_plans(args, settings):
        train_ensemble(
            panel,
            districts,
            args.models_dir,
            replace(plan, model_version=args.model_version),
            settings,
        )


def _run_calibrate(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Save an untuned outbreak classifier for each disease and horizon, calibrated over three stratified folds."""
    panel = read_table(spark, args.data, "district_weeks")
    districts = _load_boundaries(spark, args)
    tree_settings = (
        QUICK_TREE_SETTINGS if args.quick else settings.budget.fixed_settings()
    )
    features = args.features or settings.model_features or None
    for model_key in product(
        args.diseases or settings.diseases, args.horizons or settings.horizons_weeks
    ):
        output_dir = f"{model_dir(args.models_dir, *model_key)}/calibrated"
        train_calibrated_classifier(
            panel, output_dir, tree_settings, *model_key, features, districts, settings
        )


def _load_boundaries(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read the districts table, or return None if it is absent. Only models with neighbour features require it."""
    return (
        read_table(spark, args.data, "districts")
        if exists(spark, f"{args.data}/districts.parquet")
        else None
    )


def _run_train_forecast(
    spark: SparkSession, args: Namespace, settings: Settings
) -> None:
    """Train and save a version of the forecast models."""
    panel = read_table(spark, args.data, "district_weeks")
    districts = _load_boundaries(spark, args)
    tree_settings = (
        QUICK_TREE_SETTINGS if args.quick else settings.budget.fixed_settings()
    )
    diseases = args.diseases or settings.diseases
    train_forecasters(
        panel,
        args.models_dir,
        args.model_version,
        tree_settings,
        diseases,
        args.horizon,
        districts,
        settings,
    )


def _run_forecast(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Overwrite the stored forecasts for one origin week, using a saved model version."""
    panel = read_table(spark, args.data, "district_weeks")
    districts = _load_boundaries(spark, args)
    job_args = args.week, args.model_version, datetime.now(UTC)
    diseases = args.diseases or settings.diseases
    store_forecasts(
        panel,
        args.models_dir,
        args.output,
        *job_args,
        diseases,
        args.horizon,
        districts,
        settings,
    )


def _run_weekly(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run the weekly (Monday) job end to end from the raw sources: panel, features, validation, scores and alerts."""
    job_args = (
        args.diseases or settings.diseases,
        args.horizons or settings.horizons_weeks,
    )
    run_week_from_sources(
        spark,
        args.data,
        args.models_dir,
        args.output,
        args.week,
        args.first,
        *job_args,
        settings,
    )


def _run_audit(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Write all scores from the saved four-week models with their inputs, and use them to answer audit requests."""
    panel = read_table(spark, args.data, "district_weeks")
    requests = read_table(spark, args.data, "api_requests")
    models = load_models(
        spark, model_dir(args.models_dir, args.disease, PUBLISHED_HORIZON_WEEKS)
    )
    output_dir = f"{args.output}/{args.disease}"
    store_auditable_scores(
        panel, _load_boundaries(spark, args), models, f"{output_dir}/scores", settings
    )
    audit_scores(requests, models, f"{output_dir}/scores").write.mode(
        "overwrite"
    ).parquet(f"{output_dir}/answers")


def _run_refresh(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run the weekly job with saved models: features, validation, scores and alerts."""
    panel = read_table(spark, args.data, "district_weeks")
    published_scores = read_table(spark, args.data, "risk_scores")
    job_args = (
        args.diseases or settings.diseases,
        args.horizons or settings.horizons_weeks,
    )
    refresh_week(
        panel,
        published_scores,
        args.models_dir,
        args.output,
        args.week,
        *job_args,
        settings,
        _load_boundaries(spark, args),
    )


def _score(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Score one week with the saved models and add the scores and their risk drivers to the published feed."""
    panel = read_table(spark, args.data, "district_weeks")
    published_scores = read_table(spark, args.data, "risk_scores")
    job_args = (
        args.week,
        datetime.now(UTC),
        args.diseases or settings.diseases,
        settings,
        _load_boundaries(spark, args),
    )
    publish_explained_scores(
        panel, published_scores, args.models_dir, args.output, *job_args
    )


def _run_publish(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Publish the current scores and alerts for one week or for all weeks."""
    scores = read_table(spark, args.data, "risk_scores")
    districts = read_table(spark, args.data, "districts")
    publish_scores(scores, f"{args.output}/risk", args.week, settings.alert_thresholds)
    publish_alerts(
        scores, districts, f"{args.output}/alerts", args.week, settings.alert_thresholds
    )


def _run_map(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Export one week's risk map as GeoJSON or as a raster."""
    scores = read_table(spark, args.data, "risk_scores")
    districts = read_table(spark, args.data, "districts")
    job_args = (
        args.output,
        args.week,
        args.model_version,
        datetime.now(UTC),
        args.disease,
        args.min_risk,
    )
    if args.format == "grid":
        export_risk_grid(scores, districts, *job_args, settings.grid)
    else:
        export_risk_map(scores, districts, *job_args, settings.alert_thresholds)


def _follow(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run a streaming job on the files arriving in a landing directory."""
    stream_df = read_table_stream(
        spark, args.landing, STREAM_TABLES[args.stream], args.files_per_batch
    )
    match args.stream:
        case "alerts":
            if args.files_per_batch:
                raise ValueError(
                    "alerts takes no --files-per-batch: a delivery's files must be sorted together"
                )
            thresholds = settings.alert_thresholds
            query = start_alert_crossings(
                stream_df, args.output, args.every, thresholds, args.accept_disorder
            )
        case "current-risk":
            query = start_current_risk(
                stream_df, args.output, args.every, settings.alert_thresholds
            )
        case "case-counts":
            query = start_case_counts(stream_df, args.output, args.every)
        case "station-quality":
            query = start_station_quality(stream_df, args.output, args.every)
        case _:
            if not args.data:
                raise ValueError(
                    f"{args.stream} needs --data for the raster headers and the districts"
                )
            headers = read_table(spark, args.data, "rasters")
            districts = read_table(spark, args.data, "districts")
            query = start_zonal_statistics(
                stream_df, headers, districts, args.output, args.every
            )
    query.awaitTermination()


def _run_query(spark: SparkSession, args: Namespace, _: Settings) -> None:
    """Run a predefined query with its defaults, and show the first rows or write the full result to NAME.parquet."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.mode("overwrite").parquet(f"{args.output}/{args.name}.parquet")
    else:
        result.show()


class Command(NamedTuple):
    """A subcommand handler with its required and optional ``OPTIONS`` keys as space-separated strings."""

    run: Callable[[SparkSession, Namespace, Settings], None]
    required: str
    optional: str = ""


COMMANDS = {
    "ingest": Command(_run_ingest, "data output first last", "domains"),
    "merge-reports": Command(_run_merge_reports, "data output"),
    "vectors": Command(_run_vectors, "data output", "config"),
    "reproject-layer": Command(_run_reproject_layer, "source output", "srid config"),
    "rasters": Command(_run_rasters, "data output", "first last domains config"),
    "panel": Command(_run_panel, "data output first last", "integrated config"),
    "update-panel": Command(_run_update_panel, "data output week first", "config"),
    "impute": Command(_run_impute, "data output", "method"),
    "features": Command(_run_features, "panel output", "disease first last config"),
    "matrix": Command(_run_matrix, "data output", "config"),
    "feature-week": Command(_run_feature_week, "data output week", "config"),
    "search": Command(
        _run_search,
        "data models-dir",
        "diseases horizons target features gap-policy stop-after quick config",
    ),
    "calibrate": Command(
        _run_calibrate, "data models-dir", "diseases horizons features quick config"
    ),
    "train": Command(
        _run_train,
        "data models-dir",
        "diseases horizons target features gap-policy model-version quick config",
    ),
    "train-forecast": Command(
        _run_train_forecast,
        "data models-dir",
        "diseases horizon model-version quick config",
    ),
    "forecast": Command(
        _run_forecast,
        "data models-dir output week",
        "diseases horizon model-version config",
    ),
    "weekly": Command(
        _run_weekly, "data models-dir output week first", "diseases horizons config"
    ),
    "audit": Command(_run_audit, "data models-dir output", "disease config"),
    "refresh": Command(
        _run_refresh, "data models-dir output week", "diseases horizons config"
    ),
    "score": Command(_score, "data models-dir output week", "diseases config"),
    "publish": Command(_run_publish, "data output", "week config"),
    "map": Command(
        _run_map, "data output week model-version", "disease min-risk format config"
    ),
    "follow": Command(
        _follow,
        "stream landing output",
        "data every files-per-batch accept-disorder config",
    ),
    "query": Command(_run_query, "name data", "output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per entry in ``COMMANDS``."""
    parser = ArgumentParser(
        prog="epiloom", description="Disease-risk mapping by district and week."
    )
    parser.set_defaults(config=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option in command.required.split():
            subparser.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in command.optional.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    settings = load_settings(args.config) if args.config else DEFAULT_SETTINGS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("epiloom").setLevel(logging.INFO)
    COMMANDS[args.command].run(spark or build_session(), args, settings)
