import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from epiloom.cli import main
from epiloom.domain import CLIMATE_COLUMNS, PANEL_KEY
from epiloom.operators.impute import impute
from epiloom.operators.impute.carry import apply_gap_policy, impute_leading_gaps
from epiloom.operators.impute.chained import fill_by_chained_regression
from epiloom.primitives.similarity import find_nearest_candidates
from epiloom.queries import quality
from epiloom.sources.tables import read_table
from tests.support import NAN, column, make_weekly_series, make_df, week


def collect_sorted_values(df, columns=CLIMATE_COLUMNS):
    return df.orderBy(*PANEL_KEY).select(*columns).toPandas().to_numpy(float)


def brute_force_distances(point, candidates, target_idx):
    """Return the squared distance to every candidate row, or infinity for rows that cannot be donors."""
    squared_diffs = (candidates - point) ** 2
    shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
    is_eligible = (shared_counts > 0) & ~np.isnan(candidates[:, target_idx])
    return np.where(
        is_eligible,
        np.nansum(squared_diffs, axis=1) * len(point) / np.maximum(shared_counts, 1),
        np.inf,
    )


def least_squares(design, outcome):
    return np.linalg.lstsq(design, outcome)[0]


def bayesian_ridge(design, outcome):
    """Fit Bayesian ridge on row-level data by evidence maximisation. The last design column is the intercept."""
    x = design[:, :-1] - design[:, :-1].mean(axis=0)
    y = outcome - outcome.mean()
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    eigenvalues = s**2
    weight_precision = 1.0
    noise_precision = 1 / (y.var() + 2e-16)
    weights = np.inf
    for _ in range(301):
        prev_weights = weights
        weights = vt.T @ (
            s / (eigenvalues + weight_precision / noise_precision) * (u.T @ y)
        )
        if np.abs(weights - prev_weights).sum() < 1e-3:
            break
        effective_dof = np.sum(
            noise_precision
            * eigenvalues
            / (weight_precision + noise_precision * eigenvalues)
        )
        weight_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            np.sum((y - x @ weights) ** 2) + 2e-6
        )
    return np.append(weights, outcome.mean() - design[:, :-1].mean(axis=0) @ weights)


def reference_chained_regression(original, tolerance=1e-3, regress=least_squares):
    """Impute missing values by chained regression on row-level data, as a reference implementation."""
    missing_mask = np.isnan(original)
    values = np.where(missing_mask, np.nanmean(original, axis=0), original)
    for _ in range(10):
        prev_values = values.copy()
        for col_idx in np.argsort(missing_mask.sum(axis=0), kind="stable"):
            design = np.column_stack(
                [np.delete(values, col_idx, axis=1), np.ones(len(values))]
            )
            is_missing = missing_mask[:, col_idx]
            values[is_missing, col_idx] = design[is_missing] @ regress(
                design[~is_missing], values[~is_missing, col_idx]
            )
        if np.abs(values - prev_values).sum(axis=1).max() < tolerance * np.nanmax(
            np.abs(original)
        ):
            break
    return values


def test_long_gap_is_partially_forward_and_backward_filled(spark):
    filled = impute(make_weekly_series(spark, value=[None, NAN, 1, *[None] * 6, 9]))
    assert column(filled, "value") == [None, 1, 1, 1, 1, 1, 1, None, 9, 9]


def test_values_are_not_filled_across_districts(spark):
    panel = make_df(
        spark,
        "ubigeo string, epi_week_start date, n bigint",
        [("a", week(0), 1), ("b", week(1), None)],
    )
    assert column(impute(panel), "n") == [1, None]


def test_unknown_method_is_rejected(spark):
    with pytest.raises(ValueError, match="method"):
        impute(make_weekly_series(spark, value=[1]), "guess")


def test_gap_policy_measures_gaps_in_calendar_weeks(spark):
    rain = [None, 1, None, 0, None, None, 2, None, None, None, None, None]
    cases = [1, 2, None, 0, None, 3, 3, 3, 3, 4, None, None]
    panel = make_weekly_series(spark, rain=rain, dengue_cases=cases).where(
        col("epi_week_start") != week(3)
    )
    result = apply_gap_policy(panel, ["rain"], {"dengue": "dengue_cases"})
    assert column(result, "week_added") == [False] * 3 + [True] + [False] * 8
    assert column(result, "rain") == [None, 1, 1, 1, 1, 1, 2] + [None] * 5
    assert column(result, "rain_imputed") == [0] * 7 + [1] * 5
    assert column(result, "dengue_cases") == [
        1,
        2,
        None,
        None,
        None,
        3,
        3,
        3,
        3,
        4,
        4,
        4,
    ]
    assert column(result, "excluded_diseases")[1:3] == [[], ["dengue"]]


def test_impute_leading_gaps_fills_only_short_leading_gaps(spark):
    temperatures = [float(i) for i in range(14)]
    rain = [None, NAN, *[2 * temp + 1 for temp in temperatures[2:8]], *[None] * 5, 27]
    gap_policy_df = apply_gap_policy(
        make_weekly_series(spark, warmth=temperatures, rain=rain),
        ["warmth", "rain"],
        {},
    )
    filled = column(impute_leading_gaps(gap_policy_df, ["warmth", "rain"]), "rain")
    assert filled == pytest.approx([1, 3, *rain[2:]])


def test_modelled_gap_policy_matches_chained_regression_outside_long_gaps(
    spark, rough_dir
):
    gap_policy_df = quality.gap_policy(spark, rough_dir)
    long_gaps = (
        collect_sorted_values(
            gap_policy_df, [f"{name}_imputed" for name in CLIMATE_COLUMNS]
        )
        == 1
    )
    expected = np.where(
        long_gaps,
        NAN,
        reference_chained_regression(collect_sorted_values(gap_policy_df)),
    )
    np.testing.assert_allclose(
        collect_sorted_values(quality.gap_policy_modelled(spark, rough_dir)),
        expected,
        atol=1e-7,
    )


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir"])
def test_knn_donors_match_brute_force_nearest_neighbours(spark, request, folder):
    folder = request.getfixturevalue(folder)
    panel = read_table(spark, folder, "district_weeks")
    values = collect_sorted_values(panel)
    row_idx_by_key = {
        tuple(key): i
        for i, key in enumerate(panel.select(*PANEL_KEY).orderBy(*PANEL_KEY).collect())
    }
    cells = quality.impute_knn(spark, folder).collect()
    assert len(cells) == np.isnan(values).sum()
    for cell in cells:
        target_idx = CLIMATE_COLUMNS.index(cell.column_name)
        distances = brute_force_distances(
            values[row_idx_by_key[cell[:2]]], values, target_idx
        )
        donors = [row_idx_by_key[tuple(donor)] for donor in cell.donors]
        nearest = np.sort(distances)[:5]
        assert len(set(donors)) == len(donors)
        np.testing.assert_allclose(
            distances[donors], nearest[np.isfinite(nearest)], atol=1e-9
        )
        assert cell.imputed_value == pytest.approx(
            np.nanmean(values[donors or slice(None), target_idx])
        )


def test_similarity_join_stays_exact_when_regions_and_queries_are_split(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 3)).round(1)
    points[rng.random(points.shape) < 0.15] = NAN
    points[:500] = [0.5, 0.5, 0.5]
    df = make_df(
        spark,
        "id int, a double, b double, c double",
        [(n, *point) for n, point in enumerate(points)],
    )
    queries = df.withColumn("needs", col("id") % 3)
    candidates = df.withColumn("candidate", struct("id"))
    result = find_nearest_candidates(
        queries,
        candidates,
        ["a", "b", "c"],
        4,
        candidates_per_task=30,
        queries_per_task=40,
    )
    rows = result.collect()
    assert (
        len(rows)
        == queries.dropna("all", subset=["a", "b", "c"]).drop("id").distinct().count()
    )
    for row in rows:
        distances = brute_force_distances(np.array(row[:3]), points, row.needs)
        neighbour_ids = [neighbour.candidate.id for neighbour in row.nearest]
        assert len(set(neighbour_ids)) == 4
        np.testing.assert_allclose(
            distances[neighbour_ids], np.sort(distances)[:4], atol=1e-12
        )


@pytest.mark.parametrize("method", ["knn", "knn_by_district"])
def test_knn_imputes_donor_mean_and_falls_back_to_column_mean(spark, method):
    panel = make_weekly_series(
        spark,
        a=[1, 2, 3, 4, 5, 60, 0, None],
        b=[10, 20, 30, 40, 50, 90, None, NAN],
        empty=[None] * 8,
    )
    filled = impute(panel, method)
    assert column(filled, "b") == [10, 20, 30, 40, 50, 90, 30, 40]
    assert column(filled, "empty") == [None] * 8


def test_knn_by_district_imputes_long_series_in_chunks(spark):
    season = [i % 52 for i in range(2600)]
    rain = [
        None if i % 3 == 0 else 2.0 * week_of_year
        for i, week_of_year in enumerate(season)
    ]
    filled = impute(
        make_weekly_series(spark, season=season, rain=rain), "knn_by_district"
    )
    assert column(filled, "rain") == [2 * week_of_year for week_of_year in season]


@pytest.mark.parametrize("method", ["knn", "knn_by_district", "mice", "bayesian_mice"])
@pytest.mark.parametrize("values", [[None, None], [1, 2], []])
def test_impute_is_noop_for_all_null_complete_or_empty_input(spark, method, values):
    assert (
        column(impute(make_weekly_series(spark, a=values, b=values), method), "a")
        == values
    )


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir"])
def test_chained_regression_on_moments_matches_row_level_reference(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    original = collect_sorted_values(read_table(spark, folder, "district_weeks"))
    filled = quality.impute_mice(spark, folder)
    np.testing.assert_allclose(
        collect_sorted_values(filled), reference_chained_regression(original), atol=1e-7
    )
    assert column(filled, "filled_cells") == np.isnan(original).sum(axis=1).tolist()


def test_chained_regression_with_distributed_moments_matches_collected_moments(spark):
    a = [1, 2, 3, None, 5, 6, 7]
    b = [3, 5, None, 9, 11, 13, 15]
    panel = make_weekly_series(spark, a=a, b=b, constant=[4] * 7)
    settings = {"columns": ["a", "b", "constant"], "max_sweeps": 3}
    collected = fill_by_chained_regression(panel, **settings)
    distributed = fill_by_chained_regression(panel, **settings, max_collected_moments=0)
    assert column(distributed, "b") == pytest.approx(column(collected, "b"))
    assert column(distributed, "b")[2] == pytest.approx(7, abs=0.05)


def test_bayesian_ridge_over_all_columns_matches_row_level_reference(spark, small_dir):
    panel = read_table(spark, small_dir, "district_weeks")
    original = collect_sorted_values(panel, panel.columns[2:])
    filled = quality.impute_panel_bayesian(spark, small_dir)
    values = collect_sorted_values(filled, panel.columns[2:])
    is_observed = ~np.isnan(original)
    errors = (
        values - reference_chained_regression(original, regress=bayesian_ridge)
    ) / np.nanstd(original, axis=0)
    assert (
        np.abs(errors).max() < 1e-6
        and (values[is_observed] == original[is_observed]).all()
    )
    assert column(filled, "filled_cells") == (~is_observed).sum(axis=1).tolist()


@pytest.mark.parametrize("max_collected_moments", [0, 10**6])
def test_bayesian_ridge_handles_collinear_and_constant_columns(
    spark, max_collected_moments
):
    rng = np.random.default_rng(3)
    a, noise = rng.normal(size=(2, 60))
    original = np.column_stack(
        [a, 2 * a, 1e5 * a + 10 * noise, np.full(60, 7.0), a + rng.normal(size=60)]
    )
    original[:9, 4], original[5:8, 2] = NAN, NAN
    panel = make_weekly_series(spark, **dict(zip("abcde", original.T.tolist())))
    filled = fill_by_chained_regression(
        panel, "abcde", max_collected_moments=max_collected_moments, bayesian=True
    )
    expected = reference_chained_regression(original, regress=bayesian_ridge)
    np.testing.assert_allclose(
        collect_sorted_values(filled, "abcde"), expected, rtol=1e-5
    )


def test_imputation_job_fills_climate_columns_and_reports_all_null_columns(
    spark, tiny_dir, tmp_path
):
    panel = read_table(spark, tiny_dir, "district_weeks").select(
        *PANEL_KEY, *CLIMATE_COLUMNS
    )
    panel.write.parquet(f"{tmp_path}/district_weeks.parquet")
    main(f"impute --data {tmp_path} --output {tmp_path}".split(), spark)
    assert not np.isnan(
        collect_sorted_values(spark.read.parquet(f"{tmp_path}/panel"))
    ).any()
    assert spark.read.parquet(
        f"{tmp_path}/reports/missing"
    ).first().missing_pct == pytest.approx(100 * 18 / 23)
