"""Reference implementations of each job, in plain DuckDB SQL over the input tables.

The statements use unpartitioned windows and cross joins, so they are an independent check on
the distributed jobs and are only suitable for small data. A file's ``-- needs:`` line lists the
statements that it depends on.
"""

from __future__ import annotations

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

_DEPENDENCY_PREFIX = "-- needs:"
_PLACEHOLDERS = {
    "space": r"[\t-\r\x1c-\x1f\x{85}\p{Z}]",
    "padding": r"'^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+\z', '', 'g'",
    "position": "source_file, source_sheet, source_row",
    "species_key": "genus, epithet, infraspecific, author",
}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _parse_dependencies(name: str) -> list[str]:
    lines = (
        line
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    return [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Return a self-contained query that includes all of its dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = _parse_dependencies(current)
        pending += [dep for dep in graph[current] if dep not in graph]
    ctes = (
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(graph).static_order()
    )
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return Template(sql).safe_substitute(_PLACEHOLDERS)
