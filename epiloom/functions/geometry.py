"""Column expressions for geometries stored as nested arrays of polygons, rings and ``(x, y)`` vertices.

A polygon's first ring is its exterior and the others are holes. Lines and points use the same nesting.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    flatten,
    floor,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from epiloom.functions.projection import build_transform_steps

GEOMETRY_TYPE = "array<array<array<struct<x: double, y: double>>>>"


def make_vertex(x: Column, y: Column) -> Column:
    """Build a ``struct<x, y>`` vertex."""
    return struct(x.alias("x"), y.alias("y"))


def flatten_vertices(geometry: Column | str) -> Column:
    """Flatten a geometry into one array of vertices, including the closing vertex of each ring."""
    return flatten(flatten(geometry))


def map_vertices(geometry: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every vertex, preserving the geometry's nesting."""
    return transform(
        geometry, lambda polygon: transform(polygon, lambda ring: transform(ring, func))
    )


def project_geometry(geometry: Column, source_srid: int, target_srid: int) -> Column:
    """Reproject a geometry to the target CRS. Equal vertices stay equal, which preserves shared boundaries."""

    def make_vertex_transform(step: Callable) -> Callable[[Column], Column]:
        return lambda point: make_vertex(*step(point.x, point.y))

    for step in build_transform_steps(F, source_srid, target_srid):
        geometry = map_vertices(geometry, make_vertex_transform(step))
    return geometry


def bounds(points: Column) -> dict[str, Column]:
    """Return the bounding box columns of a vertex array, for use with ``withColumns``."""
    return {
        "west": array_min(points.x),
        "south": array_min(points.y),
        "east": array_max(points.x),
        "north": array_max(points.y),
    }


def edges(rings: Column | str) -> Column:
    """Return all pairs of consecutive vertices in an array of rings, as ``struct<x1, y1, x2, y2>``.

    Edges are oriented bottom to top (left to right if horizontal). Adjacent districts therefore represent a
    shared boundary with identical coordinates, and agree exactly on which side of it a point lies.
    """

    def make_edge(start: Column, end: Column) -> Column:
        return struct(
            start.x.alias("x1"),
            start.y.alias("y1"),
            end.x.alias("x2"),
            end.y.alias("y2"),
        )

    def make_oriented_edge(a: Column, b: Column) -> Column:
        return when(
            (a.y < b.y) | ((a.y == b.y) & (a.x <= b.x)), make_edge(a, b)
        ).otherwise(make_edge(b, a))

    def get_ring_edges(ring: Column) -> Column:
        num_edges = greatest(size(ring) - 1, lit(0))
        return zip_with(
            F.slice(ring, 1, num_edges), F.slice(ring, 2, num_edges), make_oriented_edge
        )

    return flatten(transform(rings, get_ring_edges))


def edge_intersection_x(edge: Column, y: Column) -> Column:
    """Return the x coordinate at ``y`` of the line through an edge, or null for a horizontal edge."""
    return edge.x1 + try_divide((edge.x2 - edge.x1) * (y - edge.y1), edge.y2 - edge.y1)


def contains_point(polygon_edges: Column, x: Column, y: Column) -> Column:
    """Apply the even-odd rule. Only left and bottom edges are inclusive, so a boundary point matches one polygon."""
    crossings = F.filter(
        polygon_edges,
        lambda edge: (edge.y1 <= y)
        & (y < edge.y2)
        & (x < edge_intersection_x(edge, y)),
    )
    return size(crossings) % 2 == 1


def distance_to_edge(edge: Column, x: Column, y: Column) -> Column:
    """Return the shortest distance from a point to an edge. Zero-length edges are supported."""
    edge_dx = edge.x2 - edge.x1
    edge_dy = edge.y2 - edge.y1
    dx, dy = x - edge.x1, y - edge.y1
    t = coalesce(
        try_divide(dx * edge_dx + dy * edge_dy, edge_dx * edge_dx + edge_dy * edge_dy),
        lit(0.0),
    )
    t_clipped = least(greatest(t, lit(0.0)), lit(1.0))
    return hypot(dx - t_clipped * edge_dx, dy - t_clipped * edge_dy)


def bucket_range(low: Column, high: Column, bucket_size: Column | float) -> Column:
    """Return the indices of the fixed-width buckets that overlap ``[low, high]``."""
    return sequence(floor(low / bucket_size), floor(high / bucket_size))
