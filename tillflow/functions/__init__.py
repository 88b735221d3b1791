"""Column expressions for time, money, JSON and order validation. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted_name(name: str) -> str:
    """Quote a column, table or database name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_safe_hash(*columns: str) -> Column:
    """Return a 64-bit hash that, unlike Spark's built-in, accounts for which columns are null."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
