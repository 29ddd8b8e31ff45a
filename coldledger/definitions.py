"""Reference SQL definitions of the query results.

The ``sql`` folders next to the jobs contain one DuckDB statement per result, written for clarity
rather than scale. The jobs never run them; the tests compare each job with its reference SQL.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def load_definition(name: str) -> str:
    """Return the named definition as a complete query, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in _files() and cte_name not in ctes:
            sql = _files()[cte_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
