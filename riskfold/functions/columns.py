"""Small Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return c if isinstance(c, Column) else F.col(quote(c))


def quote(name: str) -> str:
    """Back-quote a column name so any character in it is taken literally."""
    return "`" + name.replace("`", "``") + "`"
