"""DuckDB SQL reference implementations of the queries over the standard tables, used in tests.

A file may start with a ``-- uses: a, b`` line that declares the other files it selects from.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses: "


def names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a query's SQL, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = next(_SQL_DIR.rglob(f"{cte_name}.sql")).read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(", ")
            ):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
