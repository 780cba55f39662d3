"""DuckDB SQL reference implementations of the exact queries, using default settings.

The statements are stored in the ``sql`` directory of each query's package. They are written for
clarity rather than scale, and the tests validate the Spark queries against them. A statement can
reference others as tables by declaring them in ``-- uses:`` lines.
"""

from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _parse_dependencies(sql: str) -> list[str]:
    lines = (
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    )
    return [name.strip() for line in lines for name in line.split(",")]


def has_statement(name: str) -> bool:
    """Check whether the query ``name`` has reference SQL; estimates and models do not."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a self-contained SQL statement that computes the query ``name`` from the raw tables."""
    sql_by_name, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        if cte_name not in sql_by_name:
            sql_by_name[cte_name] = _SQL_FILES[cte_name].read_text(encoding="utf-8")
            pending += _parse_dependencies(sql_by_name[cte_name])
    cte_order = TopologicalSorter(
        {cte_name: _parse_dependencies(sql) for cte_name, sql in sql_by_name.items()}
    ).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
