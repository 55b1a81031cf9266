"""Readers and writers: declared table schemas, idempotent table writes, GeoJSON and warped rasters."""
