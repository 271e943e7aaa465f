"""Reference DuckDB SQL for the queries' exact results, used to validate the jobs independently.

Statements reference the input tables by name and assume the UTC time zone.
A ``{{name}}`` placeholder expands to the shared fragment ``sql/fragments/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statements() -> dict[str, str]:
    """Return the expanded SQL statements, keyed by query name."""
    return {
        entry.name.removesuffix(".sql"): _expand_fragments(
            entry.read_text(encoding="utf-8")
        )
        for entry in sorted(_SQL_DIR.iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }


def _expand_fragments(sql: str) -> str:
    def render_fragment(match: re.Match[str]) -> str:
        fragment_sql = (_SQL_DIR / "fragments" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        return f"(\n{_expand_fragments(fragment_sql)})"

    return _FRAGMENT_PATTERN.sub(render_fragment, sql)
