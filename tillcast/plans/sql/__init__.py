"""Independent reference implementations of the queries, in DuckDB SQL over input table views.

``<query>.sql`` defines one query's expected result. The files in ``shared/`` define reusable
common table expressions (CTEs), which are prepended to any statement that references them.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def names() -> list[str]:
    """Return the names of the queries that have a SQL statement."""
    return _list_sql_names(_SQL_DIR)


def load_statement(name: str) -> str:
    """Load the SQL statement for the query ``name``, including its shared CTEs."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` references."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _resolve_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that ``sql`` references, in dependency order."""
    ctes: dict[str, str] = {}
    for name in _list_sql_names(_SQL_DIR / "shared"):
        if re.search(rf"\b(FROM|JOIN) {name}\b", sql):
            cte_sql = (_SQL_DIR / "shared" / f"{name}.sql").read_text()
            ctes |= _resolve_ctes(cte_sql) | {name: cte_sql}
    return ctes


def _list_sql_names(directory) -> list[str]:
    file_names = (entry.name for entry in directory.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
