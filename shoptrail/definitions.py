"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` directory. They query the tables of a data
directory and favour clarity over scalability. Only the tests run them, to validate job output.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEW_FILES = ("datasets/sql/event_views.sql", "sources/sql/line_views.sql")


def with_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the shared event and CSV line views as CTEs.

    Lines are read from the staged files unless the statement references ``warehouse_lines``.
    """
    views = ",\n".join(
        (_PACKAGE_DIR / name).read_text().strip() for name in _VIEW_FILES
    )
    if "warehouse_lines" in statement:
        views = views.replace("FROM staged_lines", "FROM warehouse_lines")
    return f"WITH\n{views}\nSELECT * FROM (\n{statement.strip()}\n)"


def sql_definitions() -> dict[str, str]:
    """Return all available reference SQL statements, keyed by query name."""
    view_files = {_PACKAGE_DIR / name for name in _VIEW_FILES}
    query_files = sorted(set(_PACKAGE_DIR.glob("*/sql/*.sql")) - view_files)
    return {file.stem: with_shared_views(file.read_text()) for file in query_files}
