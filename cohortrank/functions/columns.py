"""Small helpers for building select lists and aggregates from SQL expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a SQL string literal, escaped to prevent Spark's ``${...}`` variable substitution."""
    return "'" + re.sub(r"([\\']|(?<=\$)\{)", r"\\\1", text) + "'"


def double_array(values: Iterable[float]) -> str:
    """Build a SQL array literal of doubles."""
    return f"array({', '.join(f'{float(value)}D' for value in values)})"


def named_columns(**expressions: str) -> list[Column]:
    """Return an aliased column for each ``name="SQL expression"``, in argument order."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def total(value: str) -> str:
    """Sum a value over a group, treating nulls as 0."""
    return f"sum(coalesce({value}, 0))"


def yes_no(condition: str) -> str:
    """Convert a condition to a flag: 'Y' if true, 'N' if false or null."""
    return f"IF({condition}, 'Y', 'N')"


def floor_to(value: str, step: int) -> str:
    """Round an integer down to a multiple of ``step``, such as a year to its decade."""
    return f"({value} - pmod({value}, {step:d}))"


def evaluate_once(value: str) -> str:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression wherever a later filter references it, but a
    generator acts as an optimization barrier. Use at most once per select list.
    """
    return f"explode(array({value}))"
