"""Discover named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from farelake.plans import (
    audits,
    demand,
    estimates,
    fares,
    fleet,
    layers,
    marts,
    models,
    network,
    revenue,
    serving,
    steps,
    upkeep,
)

Query = Callable[..., DataFrame]

_CORE_MODULES = (steps, marts, serving, layers, upkeep)
_ANALYSIS_MODULES = (audits, revenue, fares, demand, fleet, estimates, network, models)


def get_all_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    return {
        name: query
        for module in (*_CORE_MODULES, *_ANALYSIS_MODULES)
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query with default arguments, or ``None`` if undefined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
