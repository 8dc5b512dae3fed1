"""Reference SQL for jobs whose result SQL can state exactly.

Each file in ``sql/`` is a DuckDB query over the tables registered as views under
their own names; tests run it beside the Spark job and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql(name: str) -> str:
    """The SQL text of ``sql/{name}.sql``."""
    return resources.files("eventide.plans").joinpath("sql", f"{name}.sql").read_text()
