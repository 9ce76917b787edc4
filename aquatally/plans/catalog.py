"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aquatally.plans import (
    cleaning,
    comparisons,
    distributions,
    exposure,
    history,
    mixtures,
    models,
    networks,
    quality,
    steps,
    streams,
    trends,
)

MODULES = (
    cleaning,
    quality,
    exposure,
    comparisons,
    mixtures,
    trends,
    distributions,
    history,
    streams,
    networks,
    models,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
