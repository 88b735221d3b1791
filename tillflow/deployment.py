"""Deployment inputs (lake, topic and reference data) and the report and monitor registries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.config import BadParameter, DayRange
from tillflow.functions.times import within_days
from tillflow.jobs.bronze import build_order_id_sketches
from tillflow.jobs.daily import audit_gold
from tillflow.lake import Lake
from tillflow.models import (
    demand,
    incidents,
    late_arrivals,
    missing_days,
    regression,
    segments,
    smoothing,
    spikes,
)
from tillflow.operators import (
    breakdowns,
    kpis,
    lateness,
    prices,
    quality,
    repeats,
    sketches,
    topic_health,
    traffic,
    trends,
)
from tillflow.sources.layers import read_bronze
from tillflow.sources.parquet import read_parquet
from tillflow.sources.topics import Topic
from tillflow.streaming import live_tables, windows
from tillflow.streaming.current_orders import start_current_orders
from tillflow.streaming.first_arrivals import start_first_arrivals
from tillflow.streaming.late_orders import start_late_order_capture
from tillflow.streaming.outputs import Output
from tillflow.streaming.validation import start_validated_ingest


@dataclass(frozen=True)
class Deployment:
    """The inputs available to a job. Each one is loaded lazily.

    Attributes:
        only_days: Filters ``orders`` by event date and ``messages`` by arrival date, both in UTC.
            Bronze data outside this range is not read.
        max_clock_lead: Maximum time an order's event time may be ahead of its arrival. Windowed
            monitors exclude orders beyond it, which would advance the watermark and make all
            other orders late.
    """

    spark: SparkSession
    lake: Lake
    topic: Topic
    stores_path: str | None = None
    products_path: str | None = None
    fitting_days: DayRange | None = None
    only_days: DayRange | None = None
    max_clock_lead: timedelta | None = None
    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))

    def orders(self) -> DataFrame:
        return read_bronze(self.spark, self.lake, self.only_days)

    def messages(self) -> DataFrame:
        if self.only_days is None:
            return self.topic.read()
        return self.topic.read().filter(within_days("broker_ts", self.only_days))

    def clock_checked(self, messages: DataFrame) -> DataFrame:
        """Return the orders within ``max_clock_lead``, or ``messages`` as is if it is unset."""
        if self.max_clock_lead is None:
            return messages
        return lateness.filter_plausible_timestamps(
            messages, schemas.ORDER.names, self.max_clock_lead
        )

    def stores(self) -> DataFrame:
        if self.stores_path is None:
            raise BadParameter("this needs the store list")
        return read_parquet(self.spark, self.stores_path, schemas.STORE)

    def products(self) -> DataFrame:
        if self.products_path is None:
            raise BadParameter("this needs the price list")
        return read_parquet(self.spark, self.products_path, schemas.PRODUCT)

    def days(self) -> DayRange:
        if self.fitting_days is None:
            raise BadParameter("this needs the days to fit on")
        return self.fitting_days


Report = Callable[[Deployment], DataFrame]
# A monitor takes the deployment, a stream of the topic's messages, and an output sink.
Monitor = Callable[[Deployment, DataFrame, Output], StreamingQuery]

# Each report shares its name with the named query used to document and test it.
BRONZE_REPORTS: Mapping[str, Report] = {
    "daily_kpis_all_days": lambda d: kpis.daily_kpis(d.orders()),
    "gold_audit_by_day": lambda d: audit_gold(d.spark, d.lake, d.only_days),
    "store_daily_kpis": lambda d: breakdowns.store_daily_kpis(d.orders()),
    "product_daily_kpis": lambda d: breakdowns.product_daily_kpis(d.orders()),
    "city_local_day_kpis": lambda d: breakdowns.city_local_day_kpis(
        d.orders(), d.stores()
    ),
    "kpi_subtotals": lambda d: breakdowns.kpi_subtotals(d.orders()),
    "top_products_per_store_week": lambda d: breakdowns.top_products_per_store_week(
        d.orders()
    ),
    "weekly_monthly_kpis": lambda d: trends.weekly_monthly_kpis(d.orders()),
    "store_kpi_trends": lambda d: trends.store_kpi_trends(d.orders()),
    "intraday_running_revenue": lambda d: trends.intraday_running_revenue(d.orders()),
    "store_hour_of_week_profile": lambda d: traffic.hour_of_week_profile(
        d.orders(), d.stores()
    ),
    "store_peak_load": lambda d: traffic.peak_load(d.orders()),
    "store_silence_gaps": lambda d: traffic.find_inactivity_gaps(d.orders()),
    "product_price_history": lambda d: prices.price_history(d.orders()),
    "bronze_quality_by_day": lambda d: quality.quality_by_day(d.orders()),
    "unlisted_id_audit": lambda d: quality.find_unmatched_ids(
        d.orders(), d.stores(), d.products()
    ),
    "repair_missing_totals": lambda d: quality.repair_missing_totals(
        d.orders(), d.products()
    ),
    "daily_kpis_net_of_repeats": lambda d: repeats.compare_deduplicated_kpis(
        d.orders()
    ),
    "store_resend_audit": lambda d: repeats.resends_by_store(d.orders()),
    "approx_order_value_quantiles": lambda d: sketches.order_value_quantiles(
        d.orders()
    ),
    "approx_distinct_orders_by_period": lambda d: sketches.distinct_orders_by_period(
        build_order_id_sketches(d.spark, d.lake, d.only_days)
    ),
    "minute_revenue_spikes": lambda d: spikes.detect_revenue_spikes(d.orders()),
    "smooth_store_revenue": lambda d: smoothing.smooth_daily_revenue(d.orders()),
    "day_end_revenue_projection": lambda d: smoothing.project_day_end_revenue(
        d.orders(), d.as_of
    ),
    "estimate_missing_store_days": lambda d: missing_days.estimate_store_day_orders(
        d.orders(), d.stores()
    ),
    "store_demand_segments": lambda d: segments.cluster_stores_by_demand(
        d.orders(), d.stores()
    ),
    "store_hourly_demand_forecast": lambda d: demand.forecast_hourly_orders(
        d.orders(), d.stores(), d.days()
    ),
    "store_incident_detection": lambda d: incidents.detect_store_incidents(
        d.orders(), d.stores()
    ),
    "store_revenue_growth": lambda d: regression.estimate_store_growth(
        d.orders(), d.stores(), d.days()
    ),
    "product_price_response": lambda d: regression.estimate_price_elasticity(
        d.orders(), d.products()
    ),
}
TOPIC_REPORTS: Mapping[str, Report] = {
    "price_list_audit": lambda d: prices.price_list_deviations(
        d.messages(), d.products()
    ),
    "topic_partition_audit": lambda d: topic_health.audit_partitions(d.messages()),
    "payload_schema_drift": lambda d: topic_health.detect_schema_drift(d.messages()),
    "approx_hot_message_keys": lambda d: sketches.find_hot_keys(d.messages()),
    "store_arrival_delays": lambda d: lateness.arrival_delays(d.messages()),
    "lateness_allowance_tradeoff": lambda d: lateness.allowance_tradeoff(d.messages()),
    "daily_job_wait_tradeoff": lambda d: lateness.daily_wait_tradeoff(d.messages()),
    "late_arrival_model": lambda d: late_arrivals.backtest_lateness(
        d.messages(), d.as_of
    ),
}
REPORTS = {**BRONZE_REPORTS, **TOPIC_REPORTS}


def _make_window_monitor(aggregate: Callable[[DataFrame], DataFrame]) -> Monitor:
    return lambda d, stream, sink: sink.append(aggregate(d.clock_checked(stream)))


# Each monitor's named query is its name prefixed with "stream_".
MONITORS: Mapping[str, Monitor] = {
    "validated_ingest": lambda d, stream, sink: start_validated_ingest(stream, sink),
    "deduplicated_orders": lambda d, stream, sink: start_first_arrivals(stream, sink),
    "upsert_current_orders": lambda d, stream, sink: start_current_orders(
        stream, d.orders(), sink
    ),
    "store_status": lambda d, stream, sink: live_tables.start_store_status(
        stream, d.stores(), sink
    ),
    "approx_delay_quantiles": lambda d, stream, sink: live_tables.start_hourly_delays(
        stream, sink
    ),
    "late_order_capture": lambda d, stream, sink: start_late_order_capture(
        stream, sink, d.max_clock_lead
    ),
    "hourly_top_products": lambda d, stream, sink: windows.start_hourly_top_products(
        d.clock_checked(stream), sink
    ),
    "city_minute_revenue": lambda d, stream, sink: sink.append(
        windows.aggregate_by_city_and_minute(d.clock_checked(stream), d.stores())
    ),
    "sliding_store_revenue": _make_window_monitor(windows.sliding_store_revenue),
    "hourly_from_minutes": _make_window_monitor(windows.hours_from_minutes),
    "approx_distinct_orders": _make_window_monitor(windows.hourly_distinct_orders),
    "store_sessions": _make_window_monitor(windows.store_sessions),
}
