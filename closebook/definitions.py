"""Reference SQL definitions of each query's expected result.

A query's definition is `sql/<function name>.sql` next to its module. Definitions target DuckDB, favor
readability over performance, and assume the sample test settings. The tests compare every query
against its definition. Definitions can reference the shared CTEs in `operators/sql`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def get_definition_file(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return resources.files(package) / "sql" / f"{query.__name__}.sql"


def load_sql_definition(query: Callable) -> str:
    """Return the query's reference SQL as a single statement over the warehouse tables."""
    return prepend_shared_ctes(get_definition_file(query).read_text(encoding="utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement references."""
    files = sorted(
        (resources.files("closebook.operators") / "sql").iterdir(),
        key=lambda file: file.name,
    )
    ctes = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    used_ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in ctes.items()
        if re.search(rf"\b{name}\b", statement)
    ]
    return (
        f"WITH {', '.join(used_ctes)}\nSELECT * FROM (\n{statement}\n)"
        if used_ctes
        else statement
    )
