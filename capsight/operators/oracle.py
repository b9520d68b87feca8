"""Reference SQL (DuckDB dialect) for results that plain SQL can state.

Each file beside this module computes one result over the input tables
registered as views under their names, with the default profile settings.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

REFERENCE_SQL = ("latency_profile", "failure_profile", "reads_by_table", "table_stats", "parts_snapshot")


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
