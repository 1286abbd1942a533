"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``driftwatch/operators/sql/<query>.sql`` file computes the named query
directly over the tables registered as views under their own names.  The
test suite runs both engines and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("driftwatch.operators") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
