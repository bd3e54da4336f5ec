"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadlens.queries import (
    authors,
    communities,
    jobs,
    keywords,
    loading,
    models,
    rankings,
    sentiment,
    statistics,
    streams,
    text,
)

MODULES = (
    jobs,
    loading,
    text,
    sentiment,
    statistics,
    rankings,
    keywords,
    communities,
    authors,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
