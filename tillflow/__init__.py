"""Streaming and batch analytics for point-of-sale orders, on Apache Spark.

POS terminals send orders to a topic. A streaming job writes every message to *bronze* and
per-minute revenue to *silver*; a daily job writes the day's KPIs to *gold*; a publish job exposes
the three layers as catalog tables and CSV extracts.
"""

from tillflow.config import Settings
from tillflow.lake import Lake
from tillflow.session import build_session

__all__ = ["Lake", "Settings", "build_session"]
