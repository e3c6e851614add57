"""Quoting for column names from file headers, which may contain dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.expr(quoted(name))


def array_of(names: Iterable[str]) -> Column:
    """Combine the named columns into an array column."""
    return F.expr(f"array({', '.join(map(quoted, names))})")
