"""Test reading GeoJSON FeatureCollections across input splits against whole-file parsing."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from epiloom.cli import main
from epiloom.functions.projection import transform_coordinates
from epiloom.plans.ingest import reproject_layer
from epiloom.sources import feature_collections
from epiloom.sources.feature_collections import (
    read_collection_members,
    write_feature_collections,
)
from tests.support import setting

# Names that could be mistaken for the surrounding JSON syntax.
EDGE_CASE_NAMES = [
    '"},{"type":"Feature",',
    "}}{{{",
    "\\",
    '\\"{',
    '"features":[{',
    "Ñu 梦\n{",
    "",
]
LINE = [[-75.5, -12.25], [-74.0, 1.0, 250.0]]
GEOMETRIES = {
    "Point": LINE[0],
    "MultiPoint": LINE,
    "LineString": LINE,
    "MultiLineString": [LINE, LINE[::-1]],
    "Polygon": [LINE * 2, LINE[::-1] * 2],
    "MultiPolygon": [[LINE * 2], [LINE * 400, LINE * 2]],
}


def features(count):
    rng = random.Random(count)
    geometries = [
        {"type": kind, "coordinates": coords} for kind, coords in GEOMETRIES.items()
    ]
    return [
        {
            "properties": {
                "number": i,
                "name": rng.choice(EDGE_CASE_NAMES),
                "features": [{"share": 1.0}],
                "none": None,
            },
            "type": "Feature",
            "geometry": [*geometries, None][i % 7],
            **rng.choice([{}, {"id": i}, {"id": f"no. {i}"}]),
        }
        for i in range(count)
    ]


def read_written_collections(output_dir):
    return [
        json.loads(path.read_text(encoding="utf-8"))
        for path in output_dir.glob("part-*")
    ]


@pytest.mark.parametrize(
    ("split_bytes", "block_bytes"), [(7001, 1), (30_011, 900), (10**8, 1 << 18)]
)
def test_reads_each_feature_once_for_any_split_size_and_formatting(
    spark, tmp_path, monkeypatch, split_bytes, block_bytes
):
    decoy = {"type": "Feature", "features": [{}]}
    collections = {
        "tight": (
            {"name": "a{b", "features": features(60), "type": "FeatureCollection"},
            {"separators": ",:"},
        ),
        "indented": (
            {"more": [decoy] * 9, "features": features(9), "after": decoy},
            {"indent": 1},
        ),
        "unescaped": (
            {"features": features(30), 'not "features': [decoy]},
            {"ensure_ascii": False},
        ),
        "empty": ({"features": []}, {}),
    }
    for name, (collection, json_options) in collections.items():
        (tmp_path / name).write_text(
            json.dumps(collection, **json_options), "utf-8-sig", newline="\r\n"
        )

    captured_dfs = []
    work_table = feature_collections.work_table
    monkeypatch.setattr(
        feature_collections,
        "work_table",
        lambda df: captured_dfs.append(work_table(df)) or captured_dfs[-1],
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        members = (
            read_collection_members(spark, str(tmp_path), block_bytes)
            .filter(col("member") == "features")
            .collect()
        )
    for name, (collection, _) in collections.items():
        actual = [json.loads(row.text) for row in members if row.file.endswith(name)]
        assert (
            sorted(actual, key=lambda feature: feature["properties"]["number"])
            == collection["features"]
        )
    num_splits = (
        captured_dfs[0]
        .filter(col("file").endswith("tight"))
        .select("split")
        .distinct()
        .count()
    )
    assert num_splits >= (tmp_path / "tight").stat().st_size / split_bytes / 2


@pytest.mark.parametrize("lost_characters", [1, 3, 40])
def test_truncated_file_raises(spark, tmp_path, lost_characters):
    (tmp_path / "layer").write_text(
        json.dumps({"features": features(2)})[:-lost_characters]
    )
    with pytest.raises(ValueError, match="not one complete JSON object"):
        read_collection_members(spark, str(tmp_path))


def test_chained_reprojection_preserves_ids_properties_and_types(spark, tmp_path):
    def project(coordinates):
        if isinstance(coordinates[0], list):
            return list(map(project, coordinates))
        return pytest.approx(
            list(transform_coordinates(np, *coordinates[:2], 4326, 32619)), abs=1e-3
        )

    (tmp_path / "layer.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features(21)})
    )
    reproject_layer(spark, f"{tmp_path}/layer.geojson", f"{tmp_path}/south")
    main(
        f"reproject-layer --source {tmp_path}/south --output {tmp_path}/north --srid 32619".split(),
        spark,
    )

    files = read_written_collections(tmp_path / "north")
    expected = features(21)
    assert len(files) > 1 and all(
        file["crs"]["properties"]["name"].endswith("EPSG::32619") for file in files
    )
    for feature in expected:
        if geometry := feature["geometry"]:
            feature["geometry"] = geometry | {
                "coordinates": project(geometry["coordinates"])
            }
    actual = [feature for file in files for feature in file["features"]]
    assert (
        sorted(actual, key=lambda feature: feature["properties"]["number"]) == expected
    )


def test_writes_empty_collections_and_rejects_invalid_srid_or_geometry(spark, tmp_path):
    (tmp_path / "empty").write_text('{"type": "FeatureCollection", "features": []}')
    reproject_layer(spark, f"{tmp_path}/empty", f"{tmp_path}/out")
    assert [
        (file["type"], file["features"])
        for file in read_written_collections(tmp_path / "out")
    ] == [("FeatureCollection", [])]
    write_feature_collections(
        spark.range(1, numPartitions=3).select(lit("{}")), f"{tmp_path}/sparse"
    )
    assert sorted(
        len(file["features"]) for file in read_written_collections(tmp_path / "sparse")
    ) == [0, 1]
    with pytest.raises(ValueError, match="not a WGS84 UTM zone"):
        reproject_layer(spark, f"{tmp_path}/empty", f"{tmp_path}/other", 3857)
    (tmp_path / "flat").write_text(
        '{"features": [{"geometry": {"type": "Polygon", "coordinates": [1, 2]}}]}'
    )
    with pytest.raises(Exception, match="Cannot read the geometry"):
        reproject_layer(spark, f"{tmp_path}/flat", f"{tmp_path}/other")


def test_geometry_collection_preserves_member_order(spark, tmp_path):
    def project(coordinates):
        if not coordinates or isinstance(coordinates[0], list):
            return list(map(project, coordinates))
        return pytest.approx(
            list(transform_coordinates(np, *coordinates[:2], 4326, 32718)), abs=1e-3
        )

    def make_layer(transform):
        shapes = [
            {"type": kind, "coordinates": transform(coords)}
            for kind, coords in GEOMETRIES.items()
        ]
        empty = {"type": "LineString", "coordinates": []}
        collections = [shapes, [shapes[-1], empty, *shapes[::-1], empty], []]
        geometries = [
            {"type": "GeometryCollection", "geometries": members}
            for members in collections
        ] + shapes[:1]
        return [
            {"type": "Feature", "id": n, "properties": {}, "geometry": geom}
            for n, geom in enumerate(geometries)
        ]

    (tmp_path / "layer").write_text(
        json.dumps({"type": "FeatureCollection", "features": make_layer(list)})
    )
    reproject_layer(spark, f"{tmp_path}/layer", f"{tmp_path}/out")
    actual = [
        feature
        for file in read_written_collections(tmp_path / "out")
        for feature in file["features"]
    ]
    assert sorted(actual, key=lambda feature: feature["id"]) == make_layer(project)


@pytest.mark.parametrize(
    "member", [{"type": "GeometryCollection", "geometries": []}, {"type": "Point"}]
)
def test_unreadable_geometry_collection_member_raises(spark, tmp_path, member):
    geometry = {
        "type": "GeometryCollection",
        "geometries": [{"type": "Point", "coordinates": LINE[0]}, member],
    }
    (tmp_path / "layer").write_text(json.dumps({"features": [{"geometry": geometry}]}))
    with pytest.raises(Exception, match="Cannot read the geometry"):
        reproject_layer(spark, f"{tmp_path}/layer", f"{tmp_path}/out")
