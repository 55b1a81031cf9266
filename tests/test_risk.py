import pytest

from epiloom.functions.alerts import alert_level
from epiloom.operators.risk import (
    add_weekly_change,
    get_current_alerts,
    get_current_scores,
    latest_week,
    leading_drivers,
    find_level_escalations,
    list_alerts,
)
from tests.support import NAN, make_district_grid, column, make_df, week


def make_scores(spark, risk_by_week):
    """Build dengue risk scores for one district from a mapping of week number to score."""
    return make_df(
        spark,
        "risk_scores",
        [("010101", "dengue", week(n), 1, risk) for n, risk in risk_by_week.items()],
    )


def make_requests(spark, endpoint, *request_params):
    """Build synthetic API requests with sequential IDs starting at 0."""
    rows = [
        {"request_id": request_id, "endpoint": endpoint, **params}
        for request_id, params in enumerate(request_params)
    ]
    return make_df(spark, "api_requests", rows)


@pytest.fixture
def alerts(spark):
    scores = [
        (f"{n:06d}", "dengue", week(1), 1, risk)
        for n, risk in enumerate([0.5, 0.9, 0.5, 0.1])
    ]
    scores += [
        ("000003", "dengue", week(0), 1, 1.0),
        ("unknown", "dengue", week(1), 1, 1.0),
    ]
    scores_df = make_df(spark, "risk_scores", scores)
    return get_current_alerts(
        get_current_scores(scores_df),
        make_district_grid(spark, 2, 2),
        latest_week(scores_df),
    )


def test_alert_thresholds_are_inclusive(spark):
    scores = make_scores(spark, dict(enumerate([0.39, 0.40, 0.65, 0.80, NAN, None])))
    levels = column(scores.withColumn("level", alert_level("risk_score")), "level")
    assert levels == [None, "warning", "alert", "critical", None, None]


def test_weekly_change_is_null_when_previous_week_is_missing(spark):
    changes = add_weekly_change(make_scores(spark, {0: 0.25, 1: 0.75, 3: 0.5, 4: None}))
    assert column(changes, "change_vs_prev_week") == [None, 0.5, None, None]


def test_only_level_escalations_trigger_alerts(spark):
    escalations = find_level_escalations(
        make_scores(spark, dict(enumerate([0.3, 0.5, 0.55, None, 0.85, 0.5, 0.7])))
    )
    assert column(escalations, "alert_level") == ["warning", "critical", "alert"]
    assert column(escalations, "previous_level") == [None, "warning", "warning"]


def test_leading_drivers_breaks_ties_and_skips_missing_values(spark):
    drivers = [
        ("b", -2.0),
        ("z", NAN),
        ("a", -2.0),
        (None, 9.0),
        ("a", 2.0),
        ("c", 1.0),
        ("y", None),
        None,
    ]
    scores = make_df(
        spark, "risk_scores", [{"drivers": drivers}, {"drivers": []}, {"drivers": None}]
    )
    assert [row[3:] for row in leading_drivers(scores).collect()] == [
        (1, "a", 2),
        (2, "a", -2),
        (3, "b", -2),
    ]


def test_list_alerts_filters_sorts_and_validates_parameters(alerts):
    assert column(list_alerts(alerts), "ubigeo", ["position"]) == [
        "000001",
        "000000",
        "000002",
    ]
    assert column(list_alerts(alerts, level="warning", limit=1), "ubigeo") == ["000000"]
    assert list_alerts(alerts, region="amazon").isEmpty()
    for invalid_params in (
        {"level": "Warning"},
        {"region": "sea"},
        {"disease": "flu"},
        {"limit": 501},
    ):
        with pytest.raises(ValueError, match=next(iter(invalid_params))):
            list_alerts(alerts, **invalid_params)
