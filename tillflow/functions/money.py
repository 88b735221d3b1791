"""Monetary arithmetic that is exact to the cent, regardless of aggregation order.

Dollars are converted to whole cents before being summed or compared. Cents are kept as doubles,
which represent integers exactly up to 2**53 (about 90 trillion dollars) and aggregate faster than
decimals. An extreme amount from a faulty till also can't overflow and fail a streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName = "total_price") -> Column:
    return F.rint(as_column(amount) * 100)


def to_dollars(amount_in_cents: ColumnOrName) -> Column:
    return as_column(amount_in_cents) / 100


def sum_dollars(amount: ColumnOrName = "total_price") -> Column:
    """Sum dollar amounts exactly, ignoring nulls. Returns null if there are no values."""
    return to_dollars(F.sum(to_cents(amount)))


def line_total(unit_price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return unit price times quantity, exact to the cent."""
    # Adding zero normalizes the -0.0 of a refunded free item to 0.0.
    return to_dollars(to_cents(unit_price) * as_column(quantity)) + 0.0


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change from ``previous``, or null unless ``previous`` is positive."""
    return F.when(previous > 0, (current - previous) / previous)
