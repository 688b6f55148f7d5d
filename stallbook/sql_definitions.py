"""DuckDB reference queries over the input tables, used to test the Spark jobs.

The queries live in ``sql`` folders next to the code. They favour clear correctness over performance,
and can reference each other as tables by file name.
"""

from __future__ import annotations

import re
from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Return all queries by name, with their dependencies included as CTEs."""
    queries = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", queries[name])
            if table in queries
        ]
        return [
            dep
            for direct_dep in direct_deps
            for dep in resolve_dependencies(direct_dep)
        ] + [name]

    def build_query(name: str) -> str:
        ctes = (
            f"{dep} AS MATERIALIZED (\n{queries[dep]})"
            for dep in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
