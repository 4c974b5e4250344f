"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

The statements are written for clarity, not scalability. The tests compare each query with its
reference SQL. Queries that use random sampling, approximation or model training have none.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_DEFINITIONS_FILE = "shared_definitions"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {name.removesuffix(".sql") for name in filenames} - {_SHARED_DEFINITIONS_FILE}
    )


def get_query_sql(query_name: str) -> str:
    """Return the complete SQL statement for a query, including the shared definitions."""
    return with_shared_definitions(_read_sql_file(query_name))


def with_shared_definitions(select_sql: str) -> str:
    """Wrap a SELECT so it can use the shared definitions, such as ``changes`` and ``history``."""
    return f"{_read_sql_file(_SHARED_DEFINITIONS_FILE)}SELECT * FROM (\n{select_sql})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
