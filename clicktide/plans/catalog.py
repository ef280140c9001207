"""Registry of the standard queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicktide.plans import (
    custom,
    delivery,
    exports,
    funnels,
    ingestion,
    joins,
    lateness,
    navigation,
    payments,
    records,
    sessions,
    timers,
    traffic,
    users,
    windows,
    words,
)

_MODULES = (
    custom,
    delivery,
    exports,
    funnels,
    ingestion,
    joins,
    lateness,
    navigation,
    payments,
    records,
    sessions,
    timers,
    traffic,
    users,
    windows,
    words,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
