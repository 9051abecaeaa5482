"""Ready-made queries on the site's tables. Each takes a session and the folder that holds them."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kinwalk.queries import (
    edge_log,
    graph,
    hierarchy,
    models,
    quality,
    similarity,
    streams,
    walks,
)

QUERY_MODULES = (
    graph,
    edge_log,
    walks,
    hierarchy,
    similarity,
    quality,
    streams,
    models,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
