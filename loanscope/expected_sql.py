"""DuckDB reference queries that the tests use to verify job output.

Each query is a ``.sql`` file next to its job. A ``{name}`` placeholder expands to the query of that
name as a subquery. The queries favour clarity over performance, and no job uses them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load a reference query and expand its placeholders.

    The query reads from views named after the input tables.
    """
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", query
    )
