"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each ``NAME.sql`` file reads the raw feed tables as views named after them and
returns exactly the columns of the query ``NAME``. The test suite compares the
Spark queries with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference statements by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
