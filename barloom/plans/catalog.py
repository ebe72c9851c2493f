"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.plans import (
    flows,
    indicators,
    loads,
    lookups,
    markets,
    models,
    quality,
    readers,
    rules,
    streams,
)

TOPICS = (
    loads,
    readers,
    quality,
    lookups,
    flows,
    indicators,
    rules,
    markets,
    models,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
