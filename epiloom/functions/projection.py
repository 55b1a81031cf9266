"""Coordinate transforms between WGS84 longitude/latitude and UTM zones.

Implements Krüger's series for the transverse Mercator projection (Karney 2011, "Transverse Mercator with an
accuracy of a few nanometers") to fourth order, accurate to micrometres at 20° from the central meridian.
Spark and NumPy use the same trigonometric function names, so each formula supports both: ``xp`` is
``pyspark.sql.functions`` for columns and ``numpy`` for arrays.
"""

import math
from collections.abc import Callable
from functools import partial
from types import ModuleType

from epiloom.domain import WGS84

# WGS84 ellipsoid and UTM projection parameters.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996
FALSE_EASTING_M = 500_000.0
SOUTHERN_FALSE_NORTHING_M = 10_000_000.0

_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_RADIUS_M = (
    UTM_SCALE
    * SEMI_MAJOR_AXIS_M
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)

# Series coefficients: sphere to ellipsoid, ellipsoid to sphere, and conformal to geographic latitude.
_TO_ELLIPSOID_COEFFS = (
    _THIRD_FLATTENING / 2
    - 2 * _THIRD_FLATTENING**2 / 3
    + 5 * _THIRD_FLATTENING**3 / 16
    + 41 * _THIRD_FLATTENING**4 / 180,
    13 * _THIRD_FLATTENING**2 / 48
    - 3 * _THIRD_FLATTENING**3 / 5
    + 557 * _THIRD_FLATTENING**4 / 1440,
    61 * _THIRD_FLATTENING**3 / 240 - 103 * _THIRD_FLATTENING**4 / 140,
    49561 * _THIRD_FLATTENING**4 / 161280,
)
_TO_SPHERE_COEFFS = (
    -_THIRD_FLATTENING / 2
    + 2 * _THIRD_FLATTENING**2 / 3
    - 37 * _THIRD_FLATTENING**3 / 96
    + _THIRD_FLATTENING**4 / 360,
    -(_THIRD_FLATTENING**2) / 48
    - _THIRD_FLATTENING**3 / 15
    + 437 * _THIRD_FLATTENING**4 / 1440,
    -17 * _THIRD_FLATTENING**3 / 480 + 37 * _THIRD_FLATTENING**4 / 840,
    -4397 * _THIRD_FLATTENING**4 / 161280,
)
_TO_LATITUDE_COEFFS = (
    2 * _THIRD_FLATTENING
    - 2 * _THIRD_FLATTENING**2 / 3
    - 2 * _THIRD_FLATTENING**3
    + 116 * _THIRD_FLATTENING**4 / 45,
    7 * _THIRD_FLATTENING**2 / 3
    - 8 * _THIRD_FLATTENING**3 / 5
    - 227 * _THIRD_FLATTENING**4 / 45,
    56 * _THIRD_FLATTENING**3 / 15 - 136 * _THIRD_FLATTENING**4 / 35,
    4279 * _THIRD_FLATTENING**4 / 630,
)


def get_utm_zone_params(srid: int) -> tuple[float, float]:
    """Return the central meridian and false northing for a UTM zone's EPSG code."""
    hemisphere, zone = divmod(srid, 100)
    if hemisphere not in (326, 327) or not 1 <= zone <= 60:
        raise ValueError(f"EPSG:{srid} is not a WGS84 UTM zone")
    return zone * 6.0 - 183.0, SOUTHERN_FALSE_NORTHING_M if hemisphere == 327 else 0.0


def build_transform_steps(
    xp: ModuleType, source_srid: int, target_srid: int
) -> list[Callable]:
    """Return the ordered ``(x, y) -> (x, y)`` steps that transform the source CRS to the target CRS.

    Each step references its inputs many times. Evaluating the steps separately keeps Spark's expression trees small.
    """
    steps = []
    if source_srid not in (WGS84, target_srid):
        meridian, false_northing = get_utm_zone_params(source_srid)
        steps += [
            partial(_metres_to_sphere, xp, false_northing),
            partial(_sphere_to_degrees, xp, meridian),
        ]
    if target_srid not in (WGS84, source_srid):
        meridian, false_northing = get_utm_zone_params(target_srid)
        steps += [
            partial(_degrees_to_sphere, xp, meridian),
            partial(_sphere_to_metres, xp, false_northing),
        ]
    return steps


def transform_coordinates(
    xp: ModuleType, x, y, source_srid: int, target_srid: int
) -> tuple:
    """Transform coordinates to the target CRS. In WGS84, x is the longitude."""
    for step in build_transform_steps(xp, source_srid, target_srid):
        x, y = step(x, y)
    return x, y


def _degrees_to_sphere(xp, meridian, lon, lat):
    delta_lon = xp.radians(lon - meridian)
    phi = xp.radians(lat)
    tan_phi = xp.tan(phi)
    correction = xp.atanh(xp.sin(phi) * _ECCENTRICITY) * _ECCENTRICITY
    tan_conformal_lat = tan_phi * xp.cosh(correction) - xp.sinh(correction) * xp.sqrt(
        tan_phi * tan_phi + 1
    )
    eta = xp.asinh(xp.sin(delta_lon) / xp.hypot(tan_conformal_lat, xp.cos(delta_lon)))
    return eta, xp.atan2(tan_conformal_lat, xp.cos(delta_lon))


def _sphere_to_degrees(xp, meridian, eta, xi):
    conformal_lat = xp.asin(xp.sin(xi) / xp.cosh(eta))
    phi = conformal_lat + sum(
        xp.sin(conformal_lat * (2 * j)) * c
        for j, c in enumerate(_TO_LATITUDE_COEFFS, 1)
    )
    return xp.degrees(xp.atan2(xp.sinh(eta), xp.cos(xi))) + meridian, xp.degrees(phi)


def _sphere_to_metres(xp, false_northing, eta, xi):
    eta, xi = _apply_series(xp, _TO_ELLIPSOID_COEFFS, eta, xi)
    return eta * _RADIUS_M + FALSE_EASTING_M, xi * _RADIUS_M + false_northing


def _metres_to_sphere(xp, false_northing, x, y):
    return _apply_series(
        xp,
        _TO_SPHERE_COEFFS,
        (x - FALSE_EASTING_M) / _RADIUS_M,
        (y - false_northing) / _RADIUS_M,
    )


def _apply_series(xp, coefficients, eta, xi):
    eta_sum, xi_sum = eta, xi
    for j, coefficient in enumerate(coefficients, 1):
        scaled_eta = eta * (2 * j)
        scaled_xi = xi * (2 * j)
        eta_sum = eta_sum + xp.cos(scaled_xi) * xp.sinh(scaled_eta) * coefficient
        xi_sum = xi_sum + xp.sin(scaled_xi) * xp.cosh(scaled_eta) * coefficient
    return eta_sum, xi_sum
