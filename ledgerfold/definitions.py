"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

The queries are written for clarity on a single node and share no logic with the Spark jobs, so the
two can be validated against each other. Each query lives in the ``sql`` directory next to its job
and can select from the input tables and from other queries by file name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("plans", "streaming")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in (files("ledgerfold") / package / "sql").iterdir()
        if path.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    dependencies = [table for table in table_refs if table in statements()]
    return list(
        dict.fromkeys(
            [*(n for dep in dependencies for n in _resolve_dependencies(dep)), name]
        )
    )


def build_sql_definition(name: str) -> str:
    """Build a standalone query over the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
