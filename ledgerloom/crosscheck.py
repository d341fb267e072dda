"""Reference implementations of the queries in plain DuckDB SQL, used to cross-check their results.

The SQL files live in the ``sql`` directory next to each query's code and expect the extract's tables as
views. A ``-- uses: a, b`` directive includes the named queries as CTEs. A ``-- leaves out: id``
directive lists result columns that the SQL cannot reproduce.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_crosscheck_names() -> list[str]:
    """Return the names of all reference queries, including those used only as dependencies."""
    return sorted(_SQL_FILES)


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained SQL statement with the query's dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_SQL_FILES[dep].read_text()})"
        for dep in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def get_excluded_columns(name: str) -> list[str]:
    """Return the result columns that the reference query omits."""
    return _parse_directive(name, "leaves out")


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        dep
        for direct_dep in _parse_directive(name, "uses")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def _parse_directive(name: str, directive: str) -> list[str]:
    prefix = f"-- {directive}: "
    lines = [
        line
        for line in _SQL_FILES[name].read_text().splitlines()
        if line.startswith(prefix)
    ]
    return [value for line in lines for value in line.removeprefix(prefix).split(", ")]
