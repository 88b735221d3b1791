"""Order validation rules, shared by batch validation, streaming and monitoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.money import to_cents


def has_low_quantity() -> Column:
    """Check whether the quantity is less than one. Returns null if the quantity is null."""
    return F.col("quantity") < 1


def has_wrong_total() -> Column:
    """Check whether the total differs from price times quantity. Returns null if any is null."""
    return to_cents("total_price") != to_cents("unit_price") * F.col("quantity")


def reject_reason() -> Column:
    """Return the first validation rule an order fails, or null if it is valid."""
    return (
        F.when(F.isnull("order_id"), "missing_order_id")
        .when(F.isnull("event_ts"), "missing_event_ts")
        .when(F.coalesce(has_low_quantity(), F.lit(True)), "bad_quantity")
        .when(F.coalesce(has_wrong_total(), F.lit(True)), "bad_total")
    )
