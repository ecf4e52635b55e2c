"""Reference SQL (DuckDB dialect) stating what each query returns, over the landed tables as views.

Each query's statement lives in sql/<query name>.sql next to this module and
is written from the query's definition, not from the Spark code.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    folder = resources.files("flightlake.plans").joinpath("sql")
    return {p.name[: -len(".sql")]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
