"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from epiloom.queries import (
    evaluation,
    features,
    ingest,
    models,
    quality,
    rasters,
    risk,
    spatial,
)


def _discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = {
    name: query
    for module in (
        ingest,
        quality,
        features,
        spatial,
        rasters,
        evaluation,
        models,
        risk,
    )
    for name, query in _discover_queries(module).items()
}
