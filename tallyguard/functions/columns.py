"""Small helpers shared by the other column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match ``condition``; other rows contribute 0."""
    return F.sum(when(as_column(condition), as_column(value)).otherwise(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Apply exact integer division (SQL ``div``) to numbers or intervals."""
    return call_function("div", dividend, lit(divisor))
