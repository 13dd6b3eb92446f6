"""Reference implementations of the queries in plain DuckDB SQL, used to verify the Spark code and not built to scale.

A query's ``.sql`` file can reference the tables of a data directory by name, as well as the definitions in ``shared/``:
``$name`` expands to a shared expression, and shared subqueries are available as CTEs. Run it in the UTC time zone.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

_SHARED = Path(__file__).with_name("shared")
_EXPRESSIONS = (
    "number",
    "six_decimals",
    "bar_text",
    "readable_prices",
    "prices_by_arrival",
    "prices_by_event_time",
)
# In dependency order: each subquery may reference those before it.
_SUBQUERIES = (
    "parsed_ticks",
    "valid_ticks",
    "finite_ticks",
    "production_bars",
    "simple_ticks",
    "sound_bars",
    "returns",
    "linked_pairs",
    "parsed_messages",
    "topic_versions",
    "state_entries",
    "export_records",
)


def has_plain_sql(query: Callable) -> bool:
    return _get_sql_path(query).exists()


def plain_sql(query: Callable) -> str:
    """Return a self-contained SQL statement equivalent to ``query``."""
    return with_shared_ctes(_render_template(_get_sql_path(query)))


def with_shared_ctes(body: str) -> str:
    """Prepend the shared CTEs that ``body`` depends on, directly or transitively."""
    ctes = []
    for name in reversed(_SUBQUERIES):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([body, *ctes])):
            ctes.insert(
                0,
                f"{name} AS MATERIALIZED (\n{_render_template(_SHARED / f'{name}.sql')})",
            )
    with_clause = "WITH " + ",\n".join(ctes) + "\n" if ctes else ""
    return f"{with_clause}SELECT * FROM (\n{body})"


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def _render_template(path: Path) -> str:
    text = path.read_text()
    substitutions = {
        name: _render_template(_SHARED / f"{name}.sql").strip()
        for name in _EXPRESSIONS
        if f"${name}" in text
    }
    return Template(text).substitute(substitutions)
