"""Load the reference SQL that defines a named query's expected result."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` with the shared subquery in this package's ``name.sql``."""

    def load_subquery(placeholder: re.Match[str]) -> str:
        shared_sql = (_SHARED_SQL_DIR / f"{placeholder[1]}.sql").read_text(
            encoding="utf-8"
        )
        return f"(\n{expand_subqueries(shared_sql)})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)


def load_cross_check_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL for ``query`` over the input table views, or ``None`` if absent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_subqueries(path.read_text(encoding="utf-8")) if path.exists() else None
    )
