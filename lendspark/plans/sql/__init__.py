"""DuckDB SQL reference implementations, one file per job, written for readability rather than scale.

Tests compare job output against these queries. `{{name}}` is a placeholder for the subquery in `shared/name.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a job's query and expand its subquery placeholders. The query expects views named after the tables."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(f'shared/{match[1]}')})",
        template,
    )
