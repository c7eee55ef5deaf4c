"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition expresses a query's result as simply as possible, ignoring scalability, so it serves
as both a readable specification and an independent check. Input tables are referenced by name.
A ``-- uses: a, b`` line makes the definitions ``a`` and ``b`` available as tables, and
``b(table = a)`` evaluates ``b`` with ``a`` substituted for the named input table.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_LINE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\((\w+) = (\w+)\))?")


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency, table, replacement in _DEPENDENCY_PATTERN.findall(
            " ".join(_USES_LINE_PATTERN.findall(sql))
        ):
            add_cte(replacement or dependency)
            if replacement:
                ctes[dependency] = (
                    f"WITH {table} AS (FROM {replacement}) FROM ({build_sql_definition(dependency)})\n"
                )
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
