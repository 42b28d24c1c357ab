"""Reference SQL definitions of the queries, used to verify their results with DuckDB.

Each statement is a ``.sql`` file next to the code it describes. It selects from the input tables
and from other statements, declared as dependencies on a line starting with ``-- uses:``.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definition(name: str) -> str:
    """Load the statement in ``<name>.sql``, with its dependencies as common table expressions."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no SQL definition named {name!r}")
    sql = path.read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_statements(dependency.strip(), statements)
    statements.setdefault(name, sql)
