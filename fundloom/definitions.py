"""Reference SQL definitions of the queries, in DuckDB's dialect.

They live in a ``sql`` directory next to each ``queries`` module and are written for clarity, not for scale. The tests
compare every query with its definition, and analysts can use them to check a figure on a small extract. They read
the raw datasets as views of the same name, and may reference each other by file name.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


def get_sql_definition(query: Callable) -> str | None:
    """Return the full SQL statement for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_definitions(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_definitions(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_definitions() and name not in dependencies:
                collect_dependencies(_load_definitions()[name])
                dependencies[name] = _load_definitions()[name]

    collect_dependencies(statement)
    ctes = [
        f"{name} AS (\n{sql}\n)"
        for name, sql in (*dependencies.items(), ("result", statement))
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
