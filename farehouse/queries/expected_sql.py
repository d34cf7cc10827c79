"""DuckDB SQL reference implementations of the queries, used by tests to compute expected results.

`sql/<query>.sql` contains the statement for the query of that name. It reads the source tables as views, and may use
the CTEs defined in `sql/_shared_terms.sql`, such as `bronze` and `clean`.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_CTES_FILE = "_shared_terms.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to produce a standalone statement."""
    return f"{(_SQL_DIR / _SHARED_CTES_FILE).read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _SHARED_CTES_FILE
    }
