"""Reference implementations of the queries in plain DuckDB SQL, written for clarity rather than scale.

Each statement is a file in the `sql` directory next to its query, named after what it computes. It references the
input tables by name and declares its dependencies on other statements in a line starting with `-- uses:`.
"""

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_statement_names() -> set[str]:
    """Return the names accepted by `build_sql_statement`."""
    return set(_load_sql_files())


def build_sql_statement(name: str) -> str:
    """Build a statement that needs only the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    lines = [
        line.removeprefix(USES_DIRECTIVE)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(USES_DIRECTIVE)
    ]
    return [
        dep
        for line in lines
        for direct_dep in line.split(",")
        for dep in _resolve_dependencies(direct_dep.strip())
    ] + [name]
