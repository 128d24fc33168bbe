"""Monetary arithmetic in integer cents.

Sums of doubles depend on the order of addition, and therefore on partitioning. Sums of cents are
exact: totals are deterministic, compare reliably and can be subtracted without rounding drift.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.schema import CHARGE_COLUMNS

CENTS_PER_DOLLAR = 100


def to_cents(column: str) -> Column:
    """Convert a dollar column to integer cents. Null, NaN and infinite values become null."""
    return F.rint(F.col(column) * CENTS_PER_DOLLAR).try_cast("long")


def to_dollars(amount_in_cents: Column) -> Column:
    """Convert integer cents to dollars, as the nearest double."""
    return amount_in_cents / CENTS_PER_DOLLAR


def row_total_cents(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of dollar columns in cents, treating nulls as 0."""
    return reduce(add, (F.coalesce(to_cents(column), F.lit(0)) for column in columns))


def sum_cents(column: str) -> Column:
    """Return the aggregate sum of a dollar column in cents, treating nulls as 0."""
    return F.coalesce(F.sum(to_cents(column)), F.lit(0))


def billing_discrepancy_cents() -> Column:
    """Return the billed total minus the itemized charges in cents, or null if it is missing."""
    return to_cents("total_amount") - row_total_cents(CHARGE_COLUMNS)


def round_fare(amount: Column) -> Column:
    """Round to two decimals as NumPy and pandas do: scale, round half to even, scale back."""
    return F.rint(amount * CENTS_PER_DOLLAR) / CENTS_PER_DOLLAR
