import json
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from epiloom.functions.projection import transform_coordinates
from epiloom.operators.spatial.boundaries import reproject_geometries
from epiloom.operators.spatial.clusters import cluster_alerts
from epiloom.operators.spatial.contiguity import find_neighbour_pairs
from epiloom.operators.spatial.hotspots import add_local_moran, moran_permutation_test
from epiloom.primitives.components import connected_components
from tests.support import (
    assert_same_rows,
    make_box,
    make_district_grid,
    column,
    make_district,
    setting,
    make_df,
    week,
)

PANEL_SCHEMA = "ubigeo string, epi_week_start date, dengue_cases bigint"


def test_projection_matches_known_coordinates():
    assert transform_coordinates(np, -75.0, 0.0, 4326, 32718) == pytest.approx(
        (500_000, 10_000_000), abs=1e-6
    )
    # Reference values: the UTM zone half-width at the equator, and the WGS84 meridian arc from 0 to 45 degrees north.
    assert transform_coordinates(np, 0.0, 0.0, 4326, 32631) == pytest.approx(
        (166_021.443, 0), abs=1e-3
    )
    assert transform_coordinates(np, 3.0, 45.0, 4326, 32631) == pytest.approx(
        (500_000, 0.9996 * 4_984_944.378), abs=1e-3
    )
    with pytest.raises(ValueError, match="3857"):
        transform_coordinates(np, 0.0, 0.0, 4326, 3857)


def test_projection_round_trips_far_from_central_meridian():
    lon, lat = np.meshgrid(np.linspace(-95, -55, 17), np.linspace(-60, 60, 17))
    np.testing.assert_allclose(
        transform_coordinates(
            np, *transform_coordinates(np, lon, lat, 4326, 32718), 32718, 4326
        ),
        [lon, lat],
        atol=1e-10,
    )


def test_geometry_reprojection_round_trips(spark):
    districts = make_df(
        spark, "districts", [make_district("a", [make_box(-90, -5, -61, 3)], srid=4326)]
    )
    projected = reproject_geometries(districts)
    assert projected.first().geometry[0][0][0] == pytest.approx(
        transform_coordinates(np, -90.0, -5.0, 4326, 32718), abs=1e-6
    )
    round_tripped = reproject_geometries(projected, 4326, source_srids=[32718]).first()
    np.testing.assert_allclose(
        round_tripped.geometry, districts.first().geometry, atol=1e-10
    )
    with pytest.raises(Exception, match="EPSG:32718"):
        reproject_geometries(projected, 32719).collect()


def test_queen_contiguity_includes_corners_and_rook_does_not(spark):
    districts = make_district_grid(spark, 5, 5)
    assert find_neighbour_pairs(districts, "queen").count() == 144
    assert find_neighbour_pairs(districts, "rook").count() == 80


def test_enclave_is_adjacent_to_enclosing_district(spark):
    hole = make_box(1, 1, 2, 2)
    enclosing_district = make_district("host", [make_box(0, 0, 3, 3), hole[::-1]])
    districts = [
        enclosing_district,
        make_district("in", [hole]),
        make_district("far", [make_box(8, 8, 9, 9)]),
    ]
    pairs = find_neighbour_pairs(make_df(spark, "districts", districts), "rook")
    assert sorted(pairs.collect()) == [("host", "in"), ("in", "host")]


def test_local_moran_on_three_by_three_grid(spark):
    rows = [(f"{n:06d}", week(0), n + 1) for n in range(9)] + [
        (f"{n:06d}", week(1), 7) for n in range(9)
    ]
    result = add_local_moran(
        make_df(spark, PANEL_SCHEMA, [*rows, ("unknown", week(0), 99)]),
        make_district_grid(spark, 3, 3),
    )
    varying_df, constant_df = (
        result.filter(col("epi_week_start") == week(week_number))
        for week_number in (0, 1)
    )
    expected_lags = [11 / 3, 3.8, 13 / 3, 4.6, 5, 5.4, 17 / 3, 6.2, 19 / 3, None]
    assert column(varying_df, "dengue_cases_spatial_lag") == pytest.approx(
        expected_lags
    )
    assert column(varying_df, "moran_local_i")[:5] == pytest.approx(
        [32 / 45, 0.48, 8 / 45, 4 / 75, 0]
    )
    assert column(varying_df, "moran_quadrant") == [3, 3, 3, 3, 3, 1, 1, 1, 1, None]
    assert set(
        column(constant_df, "moran_local_i") + column(constant_df, "moran_quadrant")
    ) == {None}


@pytest.mark.parametrize("districts_per_task", [4, 1000])
def test_permutation_p_values_approximate_exact_p_values(spark, districts_per_task):
    cases = np.array([9, 8, 0, 0, 7, 9, 1, 0, 4, 4, 3, 3])
    districts = make_district_grid(spark, 4, 3)
    panel = make_df(
        spark,
        PANEL_SCHEMA,
        [(f"{n:06d}", week(0), int(x) or None) for n, x in enumerate(cases) if n != 2],
    )
    pairs = find_neighbour_pairs(districts).collect()
    result = moran_permutation_test(
        panel, districts, permutations=9999, districts_per_task=districts_per_task
    )
    assert result.count() == 11
    for row in result.collect():
        district_idx, neighbours = int(row.ubigeo), [
            int(pair.dst) for pair in pairs if pair.src == row.ubigeo
        ]
        sign = np.sign(cases[district_idx] - cases.mean())
        sums = np.array(
            [
                sum(subset)
                for subset in combinations(
                    np.delete(cases, district_idx), len(neighbours)
                )
            ]
        )
        tail_prob = np.mean(sign * (sums - cases[neighbours].sum()) >= 0)
        assert row.p_value == (
            pytest.approx(min(tail_prob, 1 - tail_prob), abs=0.02) if sign else None
        )
        assert row.moran_significant == int(sign != 0 and row.p_value < 0.05)


def test_permutations_are_independent_of_row_order_and_partitioning(spark):
    rows = [
        (f"{n:06d}", week(w), (n * 7 + w) % 11) for n in range(20) for w in range(3)
    ]
    districts = make_district_grid(spark, 5, 4)
    ordered_df = make_df(spark, PANEL_SCHEMA, rows)
    reversed_df = make_df(spark, PANEL_SCHEMA, rows[::-1]).repartition(5)
    partitioned_result = moran_permutation_test(
        reversed_df, districts, districts_per_task=3
    )
    assert_same_rows(moran_permutation_test(ordered_df, districts), partitioned_result)


def feature(geometry_type, coordinates):
    return json.dumps(
        {
            "type": "Feature",
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
    )


def test_connected_components_of_long_chains_across_arrow_batches(spark):
    nodes = np.random.default_rng(2).permutation(600).astype(str)
    edges = [
        (src, dst)
        for i, (src, dst) in enumerate(zip(nodes, nodes[1:]))
        if i not in (99, 449)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        component_by_node = dict(
            connected_components(
                make_df(spark, "src string, dst string", edges)
            ).collect()
        )
    labels_per_chain = [
        {component_by_node[node] for node in chain}
        for chain in np.split(nodes, [100, 450])
    ]
    assert [len(labels) for labels in labels_per_chain] == [1, 1, 1]
    assert len(set.union(*labels_per_chain)) == 3


def test_low_risk_district_separates_alert_clusters(spark):
    scores = [
        (f"{n:06d}", "dengue", week(0), 1, risk)
        for n, risk in enumerate([0.4, 0.9, 0.5, 0.39, 0.7, None])
    ]
    scores, districts = make_df(spark, "risk_scores", scores), make_district_grid(
        spark, 6, 1
    )
    clusters = [
        row[3:] for row in cluster_alerts(scores, districts).orderBy("ubigeo").collect()
    ]
    assert clusters == [("000000", 3, 0.9)] * 3 + [("000004", 1, 0.7)]
    assert cluster_alerts(scores, districts, min_risk=0.95).isEmpty()
