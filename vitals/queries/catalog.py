"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vitals.queries import (
    cleaned,
    dashboards,
    glucose,
    models,
    quality,
    refreshes,
    stored,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        cleaned,
        refreshes,
        dashboards,
        glucose,
        models,
        quality,
        stored,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
