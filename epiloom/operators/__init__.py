"""Composable ``DataFrame -> DataFrame`` operators that do not reference storage paths."""
