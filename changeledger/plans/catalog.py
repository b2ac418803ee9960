"""Registry of predefined queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changeledger.plans import (
    dimensions,
    feed,
    finance,
    history,
    ledger,
    models,
    monitoring,
    quarantine,
    staging,
    summary,
    upkeep,
)

_QUERY_MODULES = (
    feed,
    ledger,
    quarantine,
    summary,
    upkeep,
    staging,
    dimensions,
    history,
    monitoring,
    finance,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
