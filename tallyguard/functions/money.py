"""Monetary sums that do not depend on row order.

Totals across accounts use high-precision decimals and are exact regardless of size. Per-account
totals use cents stored as doubles, which is faster and exact up to 2**53 cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, rint, when

from tallyguard.functions.columns import ColumnOrName, as_column

# Amounts of this magnitude or more can only be data errors, and could overflow a decimal sum.
# They are summed separately as doubles.
LARGE_AMOUNT_THRESHOLD = 1e20
_CENTS_DECIMAL_TYPE = "decimal(28, 4)"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents, removing floating-point error but keeping real cent fractions."""
    amount = as_column(amount)
    cents = amount * 100
    rounded_cents = rint(cents)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount."""
    return as_column(cents) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts and return the nearest double, or null if there are none."""
    return combine_partial_sums(*money_partial_sums(amount))


def money_partial_sums(amount: ColumnOrName) -> tuple[Column, Column]:
    """Return two aggregates: the exact sum of regular amounts in cents, and the sum of large ones.

    Store both for totals that will be updated incrementally, so no precision is lost to rounding.
    """
    amount = as_column(amount)
    rounded_cents = rint(amount * 100)
    # Casting via long avoids the slow string-based decimal conversion for nearly all amounts.
    use_fast_path = (F.abs(amount) < 1e13) & (rounded_cents / 100 == amount)
    cents = when(
        use_fast_path, rounded_cents.cast("long").cast(_CENTS_DECIMAL_TYPE)
    ).when(
        F.abs(amount) < LARGE_AMOUNT_THRESHOLD,
        (amount.cast("decimal(27, 6)") * 100).cast(_CENTS_DECIMAL_TYPE),
    )
    return F.sum(cents), F.sum(when(F.abs(amount) >= LARGE_AMOUNT_THRESHOLD, amount))


def combine_partial_sums(exact_cents: ColumnOrName, large_sum: ColumnOrName) -> Column:
    """Combine the two aggregates from :func:`money_partial_sums` into a total amount."""
    regular_sum = (as_column(exact_cents) * expr("0.01BD")).cast("double")
    return coalesce(regular_sum + as_column(large_sum), regular_sum, large_sum)
