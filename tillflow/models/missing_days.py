"""Impute order counts for store-days with missing data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.kpis import filter_dated_orders
from tillflow.session import checkpoint_dataframe

_ITERATIONS_PER_CHECK = 3
# Convergence is considered slow unless the step size shrinks by this factor between checks.
_FAST_CONVERGENCE_RATIO = 10


def estimate_store_day_orders(
    orders: DataFrame, stores: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Return actual and expected daily orders for ``stores``, including unobserved store-days.

    Expected orders are a store factor times a day factor, fitted to match every store and day total
    over the observed store-days. A store and a day are paired only if observed store-days put them
    in the same connected component; across components the product is arbitrary.
    """
    observed = (
        filter_dated_orders(orders)
        .groupBy("store_id", "event_date")
        .agg(F.count("*").alias("orders_count"))
        .join(stores.select("store_id"), "store_id")
    )
    fitted = _fit_factors(observed, tolerance)
    store_factors = fitted.groupBy("component", "store_id").agg(
        F.max("store_factor").alias("size")
    )
    day_factors = fitted.groupBy("component", "event_date").agg(
        F.max("day_factor").alias("demand")
    )
    return (
        store_factors.join(day_factors, "component")
        .join(fitted.select(*observed.columns), ["store_id", "event_date"], "left")
        .select(
            "store_id",
            "event_date",
            F.zeroifnull("orders_count").alias("orders_count"),
            (F.col("size") * F.col("demand")).alias("expected_orders"),
        )
    )


def _fit_factors(observed: DataFrame, tolerance: float) -> DataFrame:
    """Run iterative proportional fitting until the factors and component labels converge.

    Dense data converges in a few iterations. Sparse data could take thousands, so momentum
    increases for as long as convergence is slow and the updates keep the same direction.
    """
    cells = observed.withColumns(
        {
            "store_factor": F.lit(1.0),
            "guess": F.lit(1.0),
            "component": F.col("store_id"),
        }
    )
    slow_checks, prev_step = 0, math.inf
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            cells = _run_ipf_iteration(cells, momentum=slow_checks / (slow_checks + 1))
        cells = checkpoint_dataframe(cells)
        step, labels_changed, alignment = cells.agg(
            F.zeroifnull(F.max(F.abs("step"))),
            F.bool_or("renamed"),
            F.sum(F.col("orders_count") * F.col("step") * F.col("drift")),
        ).first()
        if step <= tolerance and not labels_changed:
            return cells
        is_converging_slowly = (
            alignment > 0 and step > prev_step / _FAST_CONVERGENCE_RATIO
        )
        slow_checks = slow_checks + 1 if is_converging_slowly else 0
        prev_step = step


def _run_ipf_iteration(cells: DataFrame, momentum: float) -> DataFrame:
    """Fit day factors from the store factor estimates in ``guess``, then refit the store factors.

    The same two shuffles propagate the minimum store id from store to day to store, which
    eventually labels each connected component.
    """
    day_window = Window.partitionBy("event_date")
    store_window = Window.partitionBy("store_id")
    updated = cells.withColumns(
        {
            "day_factor": F.sum("orders_count").over(day_window)
            / F.sum("guess").over(day_window),
            "day_component": F.min("component").over(day_window),
        }
    ).withColumns(
        {
            "new_factor": F.sum("orders_count").over(store_window)
            / F.sum("day_factor").over(store_window),
            "new_component": F.min("day_component").over(store_window),
        }
    )
    new_factor = F.col("new_factor")
    log_change = F.log(new_factor / F.col("store_factor"))
    return updated.select(
        "store_id",
        "event_date",
        "orders_count",
        "day_factor",
        new_factor.alias("store_factor"),
        (new_factor * F.exp(momentum * log_change)).alias("guess"),
        F.col("new_component").alias("component"),
        F.log(new_factor / F.col("guess")).alias("step"),
        log_change.alias("drift"),
        (F.col("new_component") != F.col("component")).alias("renamed"),
    )
