"""Registry of public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortrank.queries import (
    ballots,
    candidates,
    careers,
    deliveries,
    documents,
    lines,
    models,
    positions,
    quality,
    seasons,
    thresholds,
    updates,
)

MODULES = (
    candidates,
    thresholds,
    careers,
    positions,
    ballots,
    seasons,
    quality,
    deliveries,
    documents,
    lines,
    updates,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
