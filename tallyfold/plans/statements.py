"""DuckDB reference queries for validating job results against a second engine.

Each statement is a ``.sql`` file next to the job it validates. A ``-- uses: a, b`` line declares
dependencies on other statements, which become available as CTEs with those names.
"""

import re
import sys
import unicodedata
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent


def _nfkd_table_sql() -> str:
    """Build SQL for a lookup table of characters whose decomposition contains ASCII, since DuckDB lacks NFKD."""
    value_rows = []
    for code_point in range(128, sys.maxunicode + 1):
        if unicodedata.decomposition(chr(code_point)):
            ascii_chars = "".join(
                filter(str.isascii, unicodedata.normalize("NFKD", chr(code_point)))
            )
            if ascii_chars:
                value_rows.append(
                    f"({code_point}, {[ord(character) for character in ascii_chars]})"
                )
    return (
        f"SELECT * FROM (VALUES {', '.join(value_rows)}) AS pairs (code, ascii_codes)"
    )


@cache
def _texts() -> dict[str, str]:
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.rglob("*.sql")
    }
    return {**sql_by_name, "decompositions": _nfkd_table_sql()}


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Return the dependency graph rooted at ``name``, mapping each statement to its direct dependencies."""
    uses_match = re.search(r"^-- uses: (.*)$", _texts()[name], re.MULTILINE)
    graph = {name: uses_match[1].split(", ") if uses_match else []}
    for dependency in graph[name]:
        graph.update(_resolve_dependencies(dependency))
    return graph


def has_statement(name: str) -> bool:
    return name in _texts()


def build_statement(name: str) -> str:
    """Build a self-contained query that reads from views named after the input tables."""
    *dependencies, _ = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = [
        f"{dependency} AS MATERIALIZED (\n{_texts()[dependency]})"
        for dependency in dependencies
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{_texts()[name]})"])
        + "\nSELECT * FROM result"
    )
