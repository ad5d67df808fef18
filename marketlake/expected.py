"""DuckDB reference queries for validating job results against a second engine.

A job's query is stored as `expected/<job name>.sql` next to its module. Queries are written for
readability, using simple joins and window functions over views named after the export files.
A `{name}` placeholder expands to the package's reference query of that name.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def expected_sql(job: Callable) -> str | None:
    """Return the full reference query for `job`, or `None` if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "expected" / f"{job.__name__}.sql"
    return (
        with_trusted_tables(sql_path.read_text("utf-8")) if sql_path.exists() else None
    )


def with_trusted_tables(query: str) -> str:
    """Prepend the shared table definitions, such as `trusted_orders`, to a query."""
    shared_sql = Path(__file__).with_name("trusted_tables.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{_expand_placeholders(query)}\n)"


def _expand_placeholders(query: str) -> str:
    def resolve_placeholder(match: re.Match) -> str:
        (path,) = Path(__file__).parent.glob(f"*/expected/{match[1]}.sql")
        return _expand_placeholders(path.read_text("utf-8"))

    return re.sub(r"\{([a-z_]+)\}", resolve_placeholder, query)
