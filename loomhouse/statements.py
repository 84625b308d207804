"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each statement is in the `sql` directory next to its query, and the tests compare their results. The statements
favor readability over performance and are never run by the jobs. A statement can reference another by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Return the named statement, ready to run against views of the source and star schema tables."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(sql: str) -> str:
    """Prepend the statements that `sql` depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for name in _RELATION_PATTERN.findall(sql) if name in _load_statements()
    ]
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_load_statements()[dep]), dep)
    ]
