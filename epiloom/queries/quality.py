"""Data quality checks and missing-value imputation for the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from epiloom.domain import CASE_COLUMNS, CLIMATE_COLUMNS, PANEL_KEY, WEEK_COL
from epiloom.functions.numeric import sum_columns
from epiloom.functions.weeks import week_label
from epiloom.operators.impute import impute
from epiloom.operators.impute.carry import (
    apply_gap_policy,
    forward_fill_report,
    impute_leading_gaps,
)
from epiloom.operators.impute.donors import find_donors
from epiloom.operators.quality import (
    check_completeness,
    check_ranges,
    judge_groups,
    summarise_panel,
)
from epiloom.plans.feature_runs import run_imputation
from epiloom.primitives.columns import nan_as_null, numeric_columns
from epiloom.runtime import new_work_dir
from epiloom.sources.storage import work_table
from epiloom.sources.tables import read_table


def _read_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_as_null(
        read_table(spark, data_dir, "district_weeks").select(
            *PANEL_KEY, *CLIMATE_COLUMNS
        )
    )


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's row, column and district counts."""
    return summarise_panel(read_table(spark, data_dir, "district_weeks"))


def completeness_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each panel column's missing rate and flag rates above 5%. If ``strict``, raise on any flagged column.

    One row per column, including keys. Null and NaN count as missing. Out-of-range values count as present and are
    reported by ``range_violations``.
    """
    return check_completeness(
        read_table(spark, data_dir, "district_weeks"), strict=strict
    )


def range_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report panel columns with values outside their physical bounds. If ``strict``, raise on any violation.

    One row per failing column, with its bounds, the number of out-of-range values and a log message.
    """
    return check_ranges(read_table(spark, data_dir, "district_weeks"), strict=strict)


def weekly_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run completeness and range checks on each week of the panel to determine whether it can be scored.

    One row per week, listing the columns that are more than 5% missing and those with out-of-range values.
    Table-level checks can pass even when a source failed for one week.
    """
    results = judge_groups(read_table(spark, data_dir, "district_weeks"), [WEEK_COL])
    return results.select(
        WEEK_COL, week_label(WEEK_COL).alias("week_label"), *results.columns[1:]
    )


def impute_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each numeric panel column by up to four rows and backward-fill by one.

    This is the default and cheapest imputation method. It never fills across districts, and the middle of a long
    gap remains missing.
    """
    return impute(read_table(spark, data_dir, "district_weeks"), "forward_fill")


def residual_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric column's missing rate before and after ``impute_forward_fill``.

    One row per column, each including the mean residual rate across all columns. If the residual rate is high, use a
    model-based imputation method.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    return forward_fill_report(panel, numeric_columns(panel))


def gap_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return climate and case data for every calendar week, with short gaps filled and long gaps flagged.

    Missing weeks are added. Gaps of up to four weeks in climate data and two in case counts are forward-filled.
    ``excluded_diseases`` lists the diseases whose counts are still missing and must be excluded from training.
    """
    flag_columns = [f"{name}_imputed" for name in CLIMATE_COLUMNS]
    return apply_gap_policy(read_table(spark, data_dir, "district_weeks")).select(
        *PANEL_KEY,
        "week_added",
        *CLIMATE_COLUMNS,
        *flag_columns,
        *CASE_COLUMNS.values(),
        "excluded_diseases",
    )


def gap_policy_modelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``gap_policy``, then impute short leading gaps in each climate series by chained regression.

    In the result, a climate value is null if and only if its ``_imputed`` flag marks a long gap.
    """
    return impute_leading_gaps(work_table(gap_policy(spark, data_dir)))


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest donor rows in the whole panel, and their mean, for each missing climate value.

    One row per missing cell. Distances use the climate columns present in both rows. Donors are the exact nearest
    neighbours, listed by increasing distance so that imputed values can be audited.
    """
    return find_donors(read_table(spark, data_dir, "district_weeks"), CLIMATE_COLUMNS)


def impute_knn_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the climate columns from the five most similar weeks in the same district.

    One row per panel row. Donors from the same district share its altitude and seasonality, and finding them
    requires only one shuffle.
    """
    return impute(_read_climate(spark, data_dir), "knn_by_district")


def impute_mice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the climate columns from each other by chained regression (MICE) and count the imputed cells per row.

    One row per panel row. All missing values are imputed, except in all-null columns.
    """
    null_count = sum_columns(isnull(name).cast("int") for name in CLIMATE_COLUMNS)
    return impute(
        _read_climate(spark, data_dir).withColumn("filled_cells", null_count),
        "mice",
        CLIMATE_COLUMNS,
    )


def impute_panel_bayesian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full panel with each numeric column imputed from all the others by chained Bayesian ridge regression.

    One row per panel row, with its number of imputed cells. Counts are cast to double, and predictions are neither
    rounded nor clipped. All-null columns stay null and are not used as predictors. The residual missing rate is logged.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    return run_imputation(panel, new_work_dir(spark, "imputed"), "bayesian_mice")
