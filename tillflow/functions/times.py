"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

import zoneinfo
from datetime import UTC, date, datetime, time, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.config import DayRange
from tillflow.functions import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The ISO-8601 formats that tills send. Spark's cast alone would also accept a bare year, or a bare
# time of day, to which it assigns the current date.
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_WITH_ZONE = rf"\A{_ISO_DATE}{_ISO_TIME}(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_ISO_WITHOUT_ZONE = rf"\A{_ISO_DATE}(?:{_ISO_TIME})?\z"
_POSITION_AFTER_MINUTES = len("YYYY-MM-DDTHH:MM") + 1


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def duration_text(span: timedelta) -> str:
    """Format ``span`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(span)} microseconds"


def window_bounds(name: str) -> list[Column]:
    """Flatten the window column ``name`` into ``<name>_start`` and ``<name>_end``."""
    return [F.col(name)[bound].alias(f"{name}_{bound}") for bound in ("start", "end")]


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. ``dt`` must be timezone-aware."""
    return F.timestamp_micros(F.lit(to_micros(dt - _EPOCH)))


def start_of_day(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time(), UTC))


def shift_timestamp(ts: ColumnOrName, span: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(span))


def epoch_index(ts: ColumnOrName, interval: timedelta) -> Column:
    """Return the number of whole intervals from the epoch to ``ts``, negative before 1970."""
    return F.floor(F.unix_seconds(ts) / (interval // SECOND))


def floor_timestamp(ts: ColumnOrName, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its UTC minute, hour or other whole-second interval."""
    return F.timestamp_seconds(epoch_index(ts, interval) * (interval // SECOND))


def utc_day(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(epoch_index(ts, DAY).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(epoch_index(ts, HOUR), F.lit(24)).cast("int")


def utc_weekday(ts: ColumnOrName) -> Column:
    """Return the UTC day of week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_day(ts)) + 1


def within_days(ts: ColumnOrName, days: DayRange) -> Column:
    """Check whether ``ts`` falls within ``days``, using bounds that allow predicate pushdown."""
    ts = as_column(ts)
    return (ts >= start_of_day(days.first)) & (
        ts < shift_timestamp(start_of_day(days.last), DAY)
    )


def arrival_delay() -> Column:
    """Return the microseconds from an order's event time to its arrival at the broker."""
    return F.unix_micros("broker_ts") - F.unix_micros("event_ts")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format, returning null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Returns null if invalid."""
    text = as_column(text)
    with_utc = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    # Spark's cast accepts a zone offset only if the seconds are present.
    has_seconds = F.substring(text, _POSITION_AFTER_MINUTES, 1) == ":"
    padded = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), _POSITION_AFTER_MINUTES, 0)
    )
    normalized = F.when(text.rlike(_ISO_WITH_ZONE), padded).when(
        text.rlike(_ISO_WITHOUT_ZONE), with_utc
    )
    return normalized.try_cast("timestamp_ltz")


def format_event_time(ts: ColumnOrName) -> Column:
    """Format ``ts`` as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``, omitting the fraction if it is zero."""
    elapsed = F.expr("INTERVAL 1 SECOND") * F.unix_seconds(ts)
    utc_text = (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed).cast("string")
    micros = F.pmod(F.unix_micros(ts), F.lit(to_micros(SECOND)))
    fraction_text = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(utc_text, F.lit(" "), F.lit("T")),
        F.when(micros > 0, fraction_text).otherwise(""),
        F.lit("Z"),
    )


@cache
def _get_iana_timezones() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


def zone_or_utc(zone: ColumnOrName) -> Column:
    """Return ``zone`` if it exactly matches an IANA name the JVM supports, otherwise ``UTC``."""
    zone = as_column(zone)
    is_iana = F.array_contains(F.split(F.lit(_get_iana_timezones()), ","), zone)
    is_supported = (
        F.concat(F.lit("2000-01-01 00:00:00 "), zone)
        .try_cast("timestamp_ltz")
        .isNotNull()
    )
    return F.when(is_iana & is_supported, zone).otherwise("UTC")


def to_local_time(ts: ColumnOrName, zone: ColumnOrName) -> Column:
    """Shift ``ts`` so ``utc_day``, ``utc_hour`` and ``utc_weekday`` return values for ``zone``."""
    return F.from_utc_timestamp(ts, as_column(zone))
