"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from luxfield.plans import (
    dashboard,
    health,
    light,
    live,
    maintenance,
    streams,
    warehouse,
    weather,
)

QUERY_MODULES = (
    warehouse,
    weather,
    live,
    streams,
    dashboard,
    light,
    health,
    maintenance,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
