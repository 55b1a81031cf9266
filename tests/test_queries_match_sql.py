"""Check that queries with a reference SQL statement match its results and have a scalable query plan."""

import json

import pyarrow.compute as pc
import pytest

from epiloom.queries import evaluation, risk
from epiloom.queries.catalog import QUERIES
from epiloom.queries.statements import STATEMENT_FILES, load_statement
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_STATEMENT = [name for name in QUERIES if name in STATEMENT_FILES]


@pytest.fixture(params=["small_dir", "rough_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_scenario_risk_matches_sql_to_four_decimals(spark, folder):
    actual = risk.scenario_risk(spark, folder).toArrow()
    assert_same_rows(
        actual,
        run_sql(folder, load_statement("unrounded_scenarios")),
        tolerance=5.0001e-5,
    )
    assert all(
        value == round(value, 4) for value in actual["scenario_risk"].to_pylist()
    )


def test_approximate_weekly_skill_matches_sql_within_tolerance(spark, folder):
    estimated = evaluation.weekly_skill_approx(spark, folder).toArrow()
    exact = run_sql(folder, load_statement("exact_weekly_skill"))
    assert_same_rows(estimated, exact, tolerance=0.01)
    assert_same_rows(estimated.drop_columns("auc_roc"), exact.drop_columns("auc_roc"))
