"""Reference implementations of the queries, written in DuckDB SQL over the input tables.

Each topic module has a directory here, and the tests compare each query with the SQL file of the same name. A file may
depend on the results of other files, declared on its first line as `-- uses: name, name`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(SQL_FILES)


def build_statement(query_name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in load_with_dependencies(query_name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"


def load_with_dependencies(query_name: str) -> dict[str, str]:
    """Load the SQL of a query and its transitive dependencies, keyed by name in dependency order."""
    sql = SQL_FILES[query_name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    sql_by_name: dict[str, str] = {}
    for dependency in uses_match.group(1).split(", ") if uses_match else ():
        sql_by_name |= load_with_dependencies(dependency)
    return sql_by_name | {query_name: sql}
