"""Reference SQL definitions for some of the corpus jobs, in the DuckDB dialect."""

from __future__ import annotations

from importlib.resources import files


def build_sql_definition(name: str) -> str:
    """Load the SQL for job ``name``, ready to run against the corpus tables."""
    return (files("ledgerfold.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
