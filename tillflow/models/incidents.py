"""Anomaly detection on each store's hourly orders and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.json_text import nested_literal
from tillflow.functions.times import DAY, HOUR, epoch_index
from tillflow.models.demand import (
    aggregate_hourly_orders,
    build_store_hour_grid,
    with_expected_orders,
)
from tillflow.operators.kpis import is_trading_day
from tillflow.sinks.parquet import materialize

# Scales a median absolute deviation to an estimate of the standard deviation.
_MAD_TO_STDDEV = 1.4826
# Lower bound on the standard deviation of order value, as a fraction of the typical value.
_MIN_ORDER_VALUE_SPREAD = 0.6
# Minimum effect sizes, since at high volume even small deviations are statistically significant.
_SURGE_FACTOR = 2.0
_OUTAGE_FACTOR = 0.2
_ORDER_VALUE_FACTOR = 2.0
# A longer gap between trading days indicates a closure or a clock error rather than an outage.
_MAX_OUTAGE_HOURS = 7 * (DAY // HOUR)


def detect_store_incidents(
    orders: DataFrame, stores: DataFrame, min_score: float = 4.5
) -> DataFrame:
    """Return the store-hours flagged as an ``outage``, a ``crowd`` or a ``faulty_till``.

    Every hour with orders is scored, including the latest. Baseline fitting and outage detection
    are limited to the chain's trading periods. The last hour of a period may be incomplete, so it
    is excluded from both.

    ``score`` is the distance from the store's baseline in standard deviations. A single low-volume
    hour is weak evidence in a small store, so outages are scored over consecutive low-volume hours,
    and each of them in which orders were expected gets the run's score. A till is flagged as faulty
    when the hour's average order value is anomalous.
    """
    hourly_orders = materialize(aggregate_hourly_orders(orders), "store-hours")
    hour = epoch_index("hour_start", HOUR)
    periods = _get_trading_periods(hourly_orders)
    trading_hours = F.flatten(
        F.transform(periods, lambda bounds: F.sequence(bounds[0], bounds[1]))
    )
    observed_hours = hourly_orders.agg(F.collect_set(hour)).scalar()
    store_hours = build_store_hour_grid(
        hourly_orders, stores, F.array_union(trading_hours, observed_hours)
    ).withColumn(
        "is_complete",
        F.exists(periods, lambda bounds: (bounds[0] <= hour) & (hour < bounds[1])),
    )
    store_hours = with_expected_orders(store_hours, F.col("is_complete"))
    store_hours = _with_ticket_score(_with_outage_score(store_hours))
    observed = F.col("orders_count")
    expected = F.col("expected_orders")
    scores = {
        "outage": F.col("outage_score"),
        "crowd": F.when(
            observed >= _SURGE_FACTOR * expected, _poisson_score(observed, expected)
        ),
        "faulty_till": F.col("ticket_score"),
    }
    top_incident = F.greatest(
        *(
            F.struct(s.alias("score"), F.lit(name).alias("incident"))
            for name, s in scores.items()
        )
    )
    return (
        store_hours.withColumn("strongest", top_incident)
        .filter(F.col("strongest.score") >= min_score)
        .select(
            "store_id",
            "hour_start",
            "strongest.incident",
            "orders_count",
            "expected_orders",
            "revenue_usd",
            (expected * F.col("usual_ticket")).alias("expected_revenue_usd"),
            "strongest.score",
        )
    )


def _get_trading_periods(hourly_orders: DataFrame) -> Column:
    """Return each trading period's first and last epoch hour with orders, as an array literal."""
    hour = epoch_index("hour_start", HOUR)
    days = hourly_orders.groupBy(epoch_index("hour_start", DAY)).agg(
        F.sum("orders_count").alias("orders_count"),
        F.array(F.min(hour), F.max(hour)).alias("ends"),
    )
    periods = []
    for first_hour, last_hour in sorted(
        day.ends for day in days.filter(is_trading_day(days)).collect()
    ):
        if periods and first_hour - periods[-1][1] <= _MAX_OUTAGE_HOURS:
            periods[-1][1] = last_hour
        else:
            periods.append([first_hour, last_hour])
    return nested_literal(periods, "array<array<bigint>>")


def _poisson_score(observed: Column, expected: Column) -> Column:
    """Return the square root of the Poisson deviance, close to a z-score even for small counts."""
    log_term = F.when(
        observed > 0, observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0.0)
    return F.sqrt(F.greatest(2 * (log_term - observed + expected), F.lit(0.0)))


def _with_outage_score(store_hours: DataFrame) -> DataFrame:
    observed = F.col("orders_count")
    expected = F.col("expected_orders")
    store_window = Window.partitionBy("store_id")
    is_low_volume = F.col("is_complete") & (observed <= _OUTAGE_FACTOR * expected)
    run_window = Window.partitionBy("store_id", "lively_hours_before", is_low_volume)
    is_business_hour = expected >= _OUTAGE_FACTOR * F.avg(expected).over(store_window)
    score = _poisson_score(
        F.sum(observed).over(run_window), F.sum(expected).over(run_window)
    )
    return store_hours.withColumn(
        "lively_hours_before",
        F.count_if(~is_low_volume).over(store_window.orderBy("hour_start")),
    ).withColumn("outage_score", F.when(is_low_volume & is_business_hour, score))


def _with_ticket_score(store_hours: DataFrame) -> DataFrame:
    """Score hourly average order value against the store's median and MAD, which resist outliers."""
    store_window = Window.partitionBy("store_id")
    avg_order_value = F.try_divide("revenue_usd", "priced_orders")
    baseline = F.col("usual_ticket")
    deviation = F.abs(avg_order_value - baseline) * F.sqrt("priced_orders")
    robust_stddev = F.greatest(
        _MAD_TO_STDDEV * F.percentile_approx(deviation, 0.5).over(store_window),
        _MIN_ORDER_VALUE_SPREAD * F.abs(baseline),
    )
    is_outlier = ~avg_order_value.between(
        baseline / _ORDER_VALUE_FACTOR, baseline * _ORDER_VALUE_FACTOR
    )
    store_hours = store_hours.withColumn(
        "usual_ticket", F.percentile_approx(avg_order_value, 0.5).over(store_window)
    )
    return store_hours.withColumn(
        "ticket_score", F.when(is_outlier, F.try_divide(deviation, robust_stddev))
    )
