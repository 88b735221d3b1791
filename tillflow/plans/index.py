"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.daily import queries as daily
from tillflow.plans.estimates import queries as estimates
from tillflow.plans.forecasts import queries as forecasts
from tillflow.plans.ingest import queries as ingest
from tillflow.plans.monitors import queries as monitors
from tillflow.plans.publishing import queries as publishing
from tillflow.plans.quality import queries as quality
from tillflow.plans.retention import queries as retention
from tillflow.plans.sales import queries as sales
from tillflow.plans.topic import queries as topic

Query = Callable[[SparkSession, str], DataFrame]

_AREAS = (
    ingest,
    daily,
    publishing,
    quality,
    retention,
    sales,
    monitors,
    topic,
    estimates,
    forecasts,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of every area's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in _AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_query_description(name: str) -> str:
    """Return the first line of the named query's docstring."""
    return (get_named_queries()[name].__doc__ or "").partition("\n")[0]
