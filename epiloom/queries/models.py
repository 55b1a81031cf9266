"""Model training, scoring, explanation and forecasting.

These queries default to small models that train in about a minute. For production models, pass ``FULL_BUDGET`` or
larger ``TreeSettings``, or use the command line.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, get, lit, posexplode

from epiloom.domain import (
    AUDIT_FEATURES,
    DISEASES,
    DISTRICT_COL,
    HORIZONS_WEEKS,
    PANEL_KEY,
    SCORE_KEY,
    WEEK_COL,
)
from epiloom.functions.alerts import alert_level, get_top_driver_names
from epiloom.models.attribution import add_contributions
from epiloom.models.boosting import TreeSettings, fit_booster
from epiloom.models.design import (
    ENGINEERED_FEATURES,
    add_features,
    feature_array,
    model_features,
    target,
)
from epiloom.models.ensemble import add_member_scores, add_risk_score
from epiloom.models.forecast import backtest, fit_forecaster
from epiloom.models.habitat import (
    build_habitat_cells,
    predict_suitability,
    evaluate_suitability,
)
from epiloom.models.local_regression import fit_local_regressions
from epiloom.models.sequence import forecast_case_series, evaluate_forecasts
from epiloom.models.stacking import stack_models
from epiloom.models.store import MODEL_VERSION, load_models, model_dir
from epiloom.models.training_set import build_training_set
from epiloom.models.tuning import (
    FULL_BUDGET,
    QUICK_BUDGET,
    QUICK_TREE_SETTINGS,
    TuningBudget,
    search_hyperparameters,
)
from epiloom.operators.features import add_panel_features
from epiloom.operators.metrics import PUBLISHED_HORIZON_WEEKS
from epiloom.operators.requests import answer_forecast_requests
from epiloom.plans.feature_runs import filter_through_week
from epiloom.plans.forecasting import store_forecasts, train_forecasters
from epiloom.plans.panel_upkeep import due_time
from epiloom.plans.training import (
    TrainingPlan,
    labelled_samples,
    search_model,
    train_calibrated_classifier,
    train_classifier_grid,
    train_ensemble,
    train_scoring_pairs,
)
from epiloom.plans.weekly_refresh import (
    audit_scores,
    publish_explained_scores,
    refresh_week,
    run_week_from_sources,
    store_auditable_scores,
)
from epiloom.primitives.revisions import get_latest_per_key
from epiloom.queries.ingest import FIRST_WEEK
from epiloom.runtime import materialise, new_work_dir
from epiloom.sources.geojson import check_features, usable_features
from epiloom.sources.storage import create_df_from_records, work_table
from epiloom.sources.tables import read_table

# Standalone searches cover the full depth range. Scoring queries run only two trials.
QUICK_SEARCH_BUDGET = replace(QUICK_BUDGET, depths=FULL_BUDGET.depths)
QUICK_SCORING_BUDGET = replace(QUICK_BUDGET, trials=2)
# Raw lags are individually less predictive than the default features, so the feature matrix needs deeper trees.
QUICK_MATRIX_BUDGET = replace(QUICK_BUDGET, depths=(5, 7))
# The same trees cover all forecast offsets, so they need enough depth to distinguish them.
QUICK_FORECAST_TREE_SETTINGS = replace(QUICK_TREE_SETTINGS, max_depth=6)
# Calibration alone needs only three fits, which leaves time for more trees.
CALIBRATED_TREE_SETTINGS = TreeSettings(
    n_estimators=30, max_depth=4, learning_rate=0.15, reg_lambda=1.0
)
# Vector sightings are rare, so the habitat model uses many shallow trees with large leaves.
HABITAT_TREE_SETTINGS = TreeSettings(
    n_estimators=20, max_depth=3, learning_rate=0.3, min_child_weight=100
)

_TRIAL_SCHEMA = """
    trial int, n_estimators int, max_depth int, learning_rate double, subsample double, colsample double,
    min_child_weight int, fold_auc array<double>, mean_auc double, is_best boolean"""


def training_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str] = AUDIT_FEATURES
) -> DataFrame:
    """Build the labelled design matrix for dengue outbreaks four rows ahead, filling missing features with 0.

    One row per labelled panel row. The ``features`` column is an array in the same order as the ``features``
    argument, which must not be empty.
    """
    columns = feature_array(features).alias("features"), target("dengue", 4).alias(
        "outbreak_label"
    )
    panel = read_table(spark, data_dir, "district_weeks")
    return (
        add_panel_features(panel)
        .select(*PANEL_KEY, *columns)
        .dropna(subset="outbreak_label")
    )


def hyperparameter_search(
    spark: SparkSession, data_dir: str, budget: TuningBudget = QUICK_SEARCH_BUDGET
) -> DataFrame:
    """Run a hyperparameter search for the outbreak classifier and return each trial's ROC AUC per spatial fold.

    One row per trial. All trials use the same five folds of 50 km blocks, and ``is_best`` marks the first trial with
    the highest mean AUC.
    """
    plan = TrainingPlan(budget=budget)
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    samples = labelled_samples(panel, districts, plan)
    search = search_hyperparameters(plan.training_set(samples), budget.draw_settings())
    records = [
        {
            "trial": trial_number,
            **asdict(trial.settings),
            "fold_auc": trial.fold_skill,
            "mean_auc": trial.mean_skill,
            "is_best": trial is search.best,
        }
        for trial_number, trial in enumerate(search.trials)
    ]
    return create_df_from_records(spark, records, _TRIAL_SCHEMA)


def resumable_model_search(
    spark: SparkSession,
    data_dir: str,
    budget: TuningBudget = FULL_BUDGET,
    stop_after: int = 20,
) -> DataFrame:
    """Run the full dengue outbreak classifier search, stopping and resuming once, and return the stored trials.

    One row per trial, with its hyperparameters, both regularisation terms, and its ROC AUC on each evaluated spatial
    fold. A ``pruned`` trial was dropped based on its validation score with a few folds and a few trees. The others
    were trained on all folds with early stopping, and ``is_best`` marks the first with the highest mean AUC.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    models_dir = new_work_dir(spark, "models")
    plan = TrainingPlan(budget=budget)
    search_model(panel, districts, models_dir, plan, stop_after=stop_after)
    trials = search_model(panel, districts, models_dir, plan)
    return trials.withColumnsRenamed(
        {"fold_skill": "fold_auc", "mean_skill": "mean_auc"}
    )


def stratified_calibration(
    spark: SparkSession,
    data_dir: str,
    disease: str = "dengue",
    horizon: int = 4,
    features: Sequence[str] | None = None,
    settings: TreeSettings = CALIBRATED_TREE_SETTINGS,
) -> DataFrame:
    """Predict each labelled week's outbreak probability with three saved classifiers, each calibrated on its own fold.

    Folds are stratified by class. ``raw_scores`` holds the margin of each classifier, trained with one fold held out.
    ``calibrated`` holds the scores after sigmoid calibration on that fold, and ``probability`` is their mean.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    models_dir = new_work_dir(spark, "models")
    samples = train_calibrated_classifier(
        panel, models_dir, settings, disease, horizon, features
    )
    return add_member_scores(
        samples, load_models(spark, models_dir).models["classifier"]
    ).select(
        *PANEL_KEY,
        col("label").alias("outbreak_label"),
        "fold",
        "raw_scores",
        "calibrated",
        "probability",
    )


def train_outbreak_ensemble(
    spark: SparkSession, data_dir: str, budget: TuningBudget = QUICK_BUDGET
) -> DataFrame:
    """Train and save the dengue outbreak classifiers, and return the out-of-fold probabilities.

    One row per labelled week of a known district, scored by the tuned model trained without its fold. The job also
    calibrates and saves both models, writes the feature importances and logs the run.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    training_result = train_ensemble(
        panel, districts, new_work_dir(spark, "models"), TrainingPlan(budget=budget)
    )
    return training_result.out_of_fold.select(
        *PANEL_KEY,
        "fold",
        col("label").alias("outbreak_label"),
        col("score").alias("oof_probability"),
    )


def train_on_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ENGINEERED_FEATURES,
    budget: TuningBudget = QUICK_MATRIX_BUDGET,
) -> DataFrame:
    """Train and save the dengue outbreak classifiers on feature matrix columns, and explain each score.

    One row per labelled matrix row of a known district, with its out-of-fold probability, the saved ensemble's
    ``risk_score``, and the three features that contribute most to the tuned model's margin. By default the models
    use all 45 engineered features: climate, satellite, case history, land use and cases in neighbouring districts.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    models_dir = new_work_dir(spark, "models")
    plan = TrainingPlan(features=features, budget=budget, warm_up_rows=1)
    training_result = train_ensemble(panel, districts, models_dir, plan)
    saved_models = load_models(
        spark, model_dir(models_dir, plan.disease, plan.horizon)
    ).models
    samples = materialise(
        training_result.out_of_fold.select(
            *PANEL_KEY, "fold", "label", "score", *plan.feature_names
        )
    )
    drivers = arrays_zip(
        lit(plan.feature_names).alias("feature"),
        col("contributions").alias("contribution"),
    )
    return add_contributions(
        add_risk_score(samples, saved_models), saved_models["tuned_uncalibrated"][0]
    ).select(
        *PANEL_KEY,
        "fold",
        col("label").alias("outbreak_label"),
        col("score").alias("oof_probability"),
        "risk_score",
        get_top_driver_names(drivers).alias("top_drivers"),
    )


def train_under_gap_policy(
    spark: SparkSession,
    data_dir: str,
    disease: str = "malaria",
    target_column: str = "incidence_t8",
    budget: TuningBudget = QUICK_BUDGET,
) -> DataFrame:
    """Apply the missing-data policy, train and save models for a target, and return the out-of-fold predictions.

    One row per sample: a week of a known district with an observed or imputed case count and a plausible target.
    Weeks within a long gap in the case counts are excluded from training.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    case_features = [
        name for name in ENGINEERED_FEATURES if name.startswith(f"{disease}_")
    ]
    features = [
        *TrainingPlan(disease, target_column).feature_names,
        *case_features,
        "population",
    ]
    plan = TrainingPlan(
        disease, target_column, features=features, budget=budget, gap_policy=True
    )
    return train_ensemble(
        panel, districts, new_work_dir(spark, "models"), plan
    ).out_of_fold.select(
        *PANEL_KEY,
        "week_added",
        col(f"{disease}_cases").alias("cases"),
        col("label").cast("double").alias("target"),
        "fold",
        col("score").alias("oof_prediction"),
    )


def train_case_ensemble(
    spark: SparkSession, data_dir: str, budget: TuningBudget = QUICK_BUDGET
) -> DataFrame:
    """Train and save the dengue case-count regressors, and return the out-of-fold predictions.

    One row per week of a known district with a plausible case count four rows ahead, predicted by the tuned model
    trained without its fold.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    plan = TrainingPlan(target="cases_t4", budget=budget)
    return train_ensemble(
        panel, districts, new_work_dir(spark, "models"), plan
    ).out_of_fold.select(
        *PANEL_KEY,
        "fold",
        col("label").alias("cases_t4"),
        col("score").alias("oof_prediction"),
    )


def train_all_models(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_TREE_SETTINGS
) -> DataFrame:
    """Train and register a classifier for every disease and horizon, and return their out-of-fold metrics.

    One row per model, for comparing predictive performance across diseases and horizons.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    runs = train_classifier_grid(
        panel, districts, new_work_dir(spark, "models"), settings
    )
    return runs.select(
        "disease",
        "horizon_weeks",
        "n_samples",
        "n_positive",
        "oof_auc_roc",
        "oof_auc_pr",
        "oof_brier",
    )


def ensemble_score(
    spark: SparkSession,
    data_dir: str,
    disease: str = "dengue",
    horizon: int = 4,
    budget: TuningBudget = QUICK_SCORING_BUDGET,
) -> DataFrame:
    """Train and save a pair of calibrated classifiers, reload them, and score the whole panel.

    One row per panel row, including unlabelled rows. ``risk_score`` is the weighted average of the probabilities from
    the tuned model (0.6) and the fixed model (0.4).
    """
    panel = read_table(spark, data_dir, "district_weeks")
    models_dir = new_work_dir(spark, "models")
    features_df = train_scoring_pairs(panel, models_dir, [disease], [horizon], budget)[
        disease, horizon
    ]
    scored = add_risk_score(
        features_df, load_models(spark, model_dir(models_dir, disease, horizon)).models
    )
    return scored.select(
        *PANEL_KEY,
        col("label").alias("outbreak_label"),
        "p_tuned",
        "p_fixed",
        "risk_score",
    )


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    week: str = "2024-W10",
    diseases: Sequence[str] = ("dengue",),
    horizons: Sequence[int] = HORIZONS_WEEKS,
    budget: TuningBudget = QUICK_SCORING_BUDGET,
) -> DataFrame:
    """Train models on the history up to ``week``, then run the weekly job for that week and return its scores.

    One row per district, disease and horizon. At the four-week horizon, ``new_alert`` flags an alert level higher
    than the one published for the previous week.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    published_scores = read_table(spark, data_dir, "risk_scores")
    work_dir = new_work_dir(spark, "weekly-refresh")
    train_scoring_pairs(
        filter_through_week(panel, week),
        f"{work_dir}/models",
        diseases,
        horizons,
        budget,
    )
    return refresh_week(
        panel,
        published_scores,
        f"{work_dir}/models",
        work_dir,
        week,
        diseases,
        horizons,
    )


def weekly_run_from_sources(
    spark: SparkSession,
    data_dir: str,
    week: str = "2024-W10",
    horizons: Sequence[int] = HORIZONS_WEEKS,
    budget: TuningBudget = QUICK_SCORING_BUDGET,
) -> DataFrame:
    """Train dengue models on the input panel up to ``week``, then run the weekly job on the raw sources.

    One row per district and horizon, with the score, its alert and a subset of the computed features.
    Only data that arrived by 06:00 on the following Monday is used.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    work_dir = new_work_dir(spark, "weekly-run")
    features = [*model_features("dengue"), "dengue_cases_spatial_lag"]
    models_dir = f"{work_dir}/models"
    train_scoring_pairs(
        filter_through_week(panel, week),
        models_dir,
        ["dengue"],
        horizons,
        budget,
        features,
        districts,
    )
    return run_week_from_sources(
        spark, data_dir, models_dir, work_dir, week, FIRST_WEEK, ["dengue"], horizons
    ).select(
        *SCORE_KEY,
        "horizon_weeks",
        *("dengue_cases", "temp_mean_c", "ndvi_mean"),
        *(
            "precip_cumul_30d",
            "water_area_lag4w",
            "defor_cumul_24w",
            "dengue_cases_spatial_lag",
            "risk_index",
        ),
        *("risk_score", "alert_level", "previous_risk", "new_alert"),
    )


def prediction_audit(
    spark: SparkSession, data_dir: str, budget: TuningBudget = QUICK_SCORING_BUDGET
) -> DataFrame:
    """Train on the feature matrix, store all scores with their inputs, and use them to serve each audit request.

    One row per request, with the 45 input feature values for the latest week as of the request date, the stored
    score, and the score recomputed from those values by the saved models.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    requests = read_table(spark, data_dir, "api_requests")
    work_dir = new_work_dir(spark, "audit")
    plan = TrainingPlan(features=ENGINEERED_FEATURES, budget=budget, warm_up_rows=1)
    train_ensemble(panel, districts, f"{work_dir}/models", plan)
    saved_models = load_models(
        spark, model_dir(f"{work_dir}/models", plan.disease, plan.horizon)
    )
    store_auditable_scores(panel, districts, saved_models, f"{work_dir}/scores")
    return audit_scores(requests, saved_models, f"{work_dir}/scores")


def explained_risk_scores(
    spark: SparkSession,
    data_dir: str,
    week: str = "2024-W10",
    disease: str = "dengue",
    budget: TuningBudget = QUICK_SCORING_BUDGET,
) -> DataFrame:
    """Train on the history up to ``week``, publish that week to a new feed, and return its scores and top drivers."""
    panel = read_table(spark, data_dir, "district_weeks")
    published_scores = read_table(spark, data_dir, "risk_scores")
    districts = read_table(spark, data_dir, "districts")
    work_dir = new_work_dir(spark, "explained-scores")
    now = datetime.now(UTC)
    history = filter_through_week(panel, week)
    models_dir = f"{work_dir}/models"
    features = [*model_features(disease), f"{disease}_cases_spatial_lag"]
    train_scoring_pairs(
        history,
        models_dir,
        [disease],
        [PUBLISHED_HORIZON_WEEKS],
        budget,
        features,
        districts,
    )
    feed = publish_explained_scores(
        panel,
        published_scores,
        models_dir,
        work_dir,
        week,
        now,
        [disease],
        districts=districts,
    )
    return feed.select(
        *SCORE_KEY,
        "revision",
        "risk_score",
        alert_level("risk_score").alias("alert_level"),
        get_top_driver_names("drivers").alias("top_drivers"),
    )


def holdout_backtest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_TREE_SETTINGS
) -> DataFrame:
    """Predict dengue outbreak probabilities for the latest six months with a model trained on earlier data.

    One row per labelled held-out week. Unlike cross-validation, this measures out-of-time forecasting
    performance.
    """
    predictions = backtest(
        read_table(spark, data_dir, "district_weeks"), "dengue", 4, settings
    )
    return predictions.withColumnsRenamed(
        {"label": "outbreak_label", "score": "probability"}
    )


def feature_attribution(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = AUDIT_FEATURES,
    settings: TreeSettings = QUICK_TREE_SETTINGS,
) -> DataFrame:
    """Compute each feature's Shapley contribution to the dengue outbreak margin for each district and week.

    One row per panel row and feature. For each panel row, ``base_value`` and the contributions sum to the
    model's ``margin``.
    """
    features_df = add_panel_features(read_table(spark, data_dir, "district_weeks"))
    samples = materialise(
        features_df.select(*PANEL_KEY, *features, target("dengue", 4).alias("label"))
    )
    booster = fit_booster(build_training_set(samples, features), settings)
    attributions = booster.add_margin(add_contributions(samples, booster)).withColumn(
        "values", feature_array(features)
    )
    return attributions.select(
        "*", posexplode("contributions").alias("place", "contribution")
    ).select(
        *PANEL_KEY,
        get(lit(list(features)), "place").alias("feature"),
        get("values", "place").alias("feature_value"),
        "contribution",
        "base_value",
        "margin",
    )


def district_forecast(
    spark: SparkSession,
    data_dir: str,
    disease: str = "dengue",
    horizon: int = 4,
    settings: TreeSettings = QUICK_FORECAST_TREE_SETTINGS,
) -> DataFrame:
    """Forecast the outbreak probability, with intervals, and the expected cases for each known district.

    One row per district and forecast week, starting after the district's latest week. The 80% and 95% intervals are
    estimated from errors on held-out rows.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    features_df = work_table(add_features(panel, model_features(disease)))
    forecaster = fit_forecaster(features_df, disease, horizon, settings)
    origins = get_latest_per_key(
        features_df.select(*PANEL_KEY, *forecaster.features), [DISTRICT_COL], WEEK_COL
    )
    return districts.select(DISTRICT_COL, "district_name").join(
        forecaster.forecast(origins, horizon), DISTRICT_COL
    )


def publish_forecasts(
    spark: SparkSession,
    data_dir: str,
    weeks: Sequence[str] = ("2023-W52", "2024-W01", "2024-W01"),
    diseases: Sequence[str] = DISEASES,
    settings: TreeSettings = QUICK_FORECAST_TREE_SETTINGS,
) -> DataFrame:
    """Train forecasters once on data up to ``weeks[0]``, run the forecast job for each week, and return its table.

    One row per district, disease, origin week and each of the next twelve weeks. Rerunning a week overwrites its
    rows.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    work_dir = new_work_dir(spark, "forecasts")
    train_forecasters(
        filter_through_week(panel, weeks[0]),
        f"{work_dir}/models",
        MODEL_VERSION,
        settings,
        diseases,
    )
    for week in weeks:
        due_at = due_time(week).replace(tzinfo=UTC)
        forecasts = store_forecasts(
            panel, f"{work_dir}/models", work_dir, week, MODEL_VERSION, due_at, diseases
        )
    return forecasts


def forecast_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each valid forecast request for a known district, using the requested disease and horizon.

    One row per request and forecast week, from the latest forecast in ``stored_forecasts``. No model is trained or run.
    """
    requests = read_table(spark, data_dir, "api_requests")
    forecasts = read_table(spark, data_dir, "stored_forecasts")
    districts = read_table(spark, data_dir, "districts")
    forecasts_with_names = districts.select(DISTRICT_COL, "district_name").join(
        forecasts, DISTRICT_COL
    )
    return answer_forecast_requests(requests, forecasts_with_names)


def stacked_risk_model(
    spark: SparkSession,
    data_dir: str,
    disease: str = "dengue",
    settings: TreeSettings = QUICK_TREE_SETTINGS,
    forest_trees: int = 40,
) -> DataFrame:
    """Predict outbreak risk 4, 8 and 12 weeks ahead by stacking three base models with a meta-learner.

    One row per known district, week and horizon. Base scores are out-of-fold predictions. The meta-learner is
    trained on the other folds' base scores, so it is not fully independent of the held-out fold.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    return stack_models(panel, districts, disease, settings, forest_trees=forest_trees)


def sequence_case_forecast(
    spark: SparkSession, data_dir: str, disease: str = "dengue"
) -> DataFrame:
    """Forecast cases 4, 8 and 12 weeks ahead, with 80% intervals, using a convolutional network on each time series.

    One row per district, origin week and horizon. Origins are the held-out months and each district's latest week.
    """
    return forecast_case_series(read_table(spark, data_dir, "district_weeks"), disease)


def sequence_forecast_skill(
    spark: SparkSession, data_dir: str, disease: str = "dengue"
) -> DataFrame:
    """Compare the errors of ``sequence_case_forecast`` with a naive baseline on the held-out months."""
    return evaluate_forecasts(sequence_case_forecast(spark, data_dir, disease))


def geographically_weighted_regression(
    spark: SparkSession, data_dir: str, disease: str = "dengue"
) -> DataFrame:
    """Estimate the local effects of climate and land use on incidence around each district.

    One row per district, from a distance-weighted regression on its 30 nearest districts. Mapping an effect
    shows where that factor matters.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    return fit_local_regressions(panel, districts, disease)


def vector_habitat_suitability(
    spark: SparkSession, data_dir: str, settings: TreeSettings = HABITAT_TREE_SETTINGS
) -> DataFrame:
    """Predict habitat suitability for disease vectors in each 1 km land cell and season.

    The model is trained on vector sightings, with weather, vegetation, elevation and land cover as features.
    Scores rank the cells; they are not probabilities.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    districts = read_table(spark, data_dir, "districts")
    map_features = read_table(spark, data_dir, "map_features")
    cells = build_habitat_cells(
        headers, tiles, districts, usable_features(check_features(map_features))
    )
    return predict_suitability(cells, districts, settings)


def habitat_model_skill(
    spark: SparkSession, data_dir: str, settings: TreeSettings = HABITAT_TREE_SETTINGS
) -> DataFrame:
    """Compute the per-season ROC AUC and Boyce index of ``vector_habitat_suitability`` on held-out blocks."""
    return evaluate_suitability(
        materialise(vector_habitat_suitability(spark, data_dir, settings))
    )
