"""DuckDB reference queries over the input tables, for the jobs that can be expressed in SQL.

The queries favour readability over scalability. Tests compare job output against their results.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_duckdb_sql(name: str) -> str:
    """Load ``<name>.sql``, inlining any statements it references from this package as CTEs."""
    statement = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        candidate
        for candidate in list_statement_names()
        if re.search(rf"\b(FROM|JOIN) {candidate}\b", statement)
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_duckdb_sql(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
