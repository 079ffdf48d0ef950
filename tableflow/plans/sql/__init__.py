"""Reference SQL of the reports, one file per report, named for what it computes.

The files use DuckDB's dialect over the report's input tables registered as views under
their own names; tests run them next to the Spark plans and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the reports that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """Text of the reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
