"""Aggregate and ratio expressions shared by the models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is stored as a double holding whole cents.  Summing doubles depends on
# the order rows arrive in, so money is summed as an exact integer number of
# minor units and turned back into a double once, at the end.
MONEY_SCALE = 2


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_minor_units(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """A money value as a whole number of minor units (cents by default)."""
    return F.round(_col(c) * F.lit(10 ** scale)).cast("bigint")


def from_minor_units(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Whole minor units back to a double amount."""
    return (_col(c) / F.lit(float(10 ** scale))).cast("double")


def money_sum(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Order-independent, exact-to-the-cent sum of a money column.

    NULLs are skipped; a group with no non-null value sums to NULL."""
    return from_minor_units(F.sum(to_minor_units(c, scale)), scale)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or
    NULL or the numerator is NULL.  Never rounded."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def count_if(condition: Column) -> Column:
    """Number of rows for which ``condition`` is true (0 for none)."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def money_sum_sql(column: str, scale: int = MONEY_SCALE) -> str:
    """SQL text of ``money_sum``, for the plain-SQL versions of queries."""
    return f"CAST(SUM(CAST(ROUND({column} * {10 ** scale}) AS BIGINT)) / {float(10 ** scale)} AS DOUBLE)"
