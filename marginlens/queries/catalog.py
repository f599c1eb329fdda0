"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marginlens.queries import (
    cleaning,
    customers,
    dashboard,
    estimates,
    exchange,
    insights,
    jobs,
    monitoring,
    planning,
    predictions,
    sales,
    streams,
)

_MODULES = (
    jobs,
    cleaning,
    exchange,
    sales,
    insights,
    dashboard,
    customers,
    monitoring,
    planning,
    streams,
    estimates,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
