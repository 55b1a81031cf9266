"""Raster operators.

A raster consists of a *header* row (grid, coordinate system, nodata value) and any number of *tile* rows (a
rectangle of one band, in row-major order). Tiles may be duplicated, missing or split arbitrarily; results do not
depend on how a raster is tiled.
"""
