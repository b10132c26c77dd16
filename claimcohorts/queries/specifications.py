"""Reference SQL for the queries, written for DuckDB with the default parameters.

Each ``.sql`` file next to the queries defines one table's expected contents, favoring clarity over
scalability. The tests compare the Spark jobs' output against it. A file can reference tables defined
in other files by declaring them in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_specification(name: str) -> bool:
    return name in _FILES


def specification(name: str) -> str:
    """One self-contained statement for a table, over source tables that bear their usual names."""
    return with_dependencies(_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES.findall(sql))):
            if name not in ctes:
                dependency_sql = _FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    collect_dependencies(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement})"
