"""Ad hoc SQL over the input tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from ledgerfold.sources.schemas import SCHEMAS
from ledgerfold.sources.tables import Tables

_QUOTED = r""" '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` """
_COMMENT = r"--[^\n]* | /\*.*?\*/"
# Matches trailing semicolons, ignoring any comments and whitespace after them. Quoted text and
# comments are captured so that the substitution preserves them.
_FINAL_SEMICOLON = re.compile(
    rf"({_QUOTED} | {_COMMENT}) | ;(?=(?>[\s;] | {_COMMENT})*\Z)",
    re.VERBOSE | re.DOTALL,
)


def run_select(
    tables: Tables, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SELECT that references input tables by name and parameters as ``:name``.

    Parameters are bound as values and never parsed as SQL. The statement runs as a subquery, so
    anything but a query fails to parse, and no temporary view remains in the session. Spark
    errors from invalid statements propagate unchanged.
    """
    referenced_tables = {
        name: tables.read(name) for name in SCHEMAS if name in statement.lower()
    }
    subquery = _FINAL_SEMICOLON.sub(r"\1", statement)
    query = f"SELECT * FROM (\n{subquery}\n)"
    if referenced_tables:
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    return tables.spark.sql(query, args=dict(parameters or {}), **referenced_tables)
