"""Arithmetic on measures."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.names import quoted

# For integers whose products and sums may overflow 64 bits.
EXACT_INTEGER_TYPE = "decimal(38, 0)"


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is exactly 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in map(quoted, columns)]
