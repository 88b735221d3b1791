"""Job parameters: data and Kafka locations, and the date range to process."""

from __future__ import annotations

import os
import re
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

# How long, in event time, streaming queries keep a window open for late-arriving orders.
WATERMARK_DELAY = timedelta(minutes=5)


class BadParameter(ValueError):
    """Raised when a job parameter is invalid or a required one is missing."""


def _env_field(env_var: str, default: str):
    return field(default_factory=lambda: os.environ.get(env_var, default))


@dataclass(frozen=True)
class Settings:
    """Storage and Kafka settings. Omitted values fall back to environment variables."""

    data_root: str = _env_field("DATA_ROOT", ".")
    brokers: str = _env_field("KAFKA_BOOTSTRAP", "localhost:9092")
    topic: str = _env_field("KAFKA_TOPIC", "orders")


def parse_day(day: str | date | None) -> date:
    """Parse a YYYY-MM-DD date, or raise ``BadParameter``. ``None`` means today in UTC."""
    if day is None:
        return datetime.now(UTC).date()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(day), re.ASCII):
        with suppress(ValueError):
            return date.fromisoformat(str(day))
    raise BadParameter(f"expected a calendar day written YYYY-MM-DD, got {day!r}")


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise BadParameter(
                f"the first day, {self.first}, is after the last, {self.last}"
            )

    @classmethod
    def parse(cls, first: str | date, last: str | date) -> DayRange:
        return cls(parse_day(first), parse_day(last))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(len(self))]
