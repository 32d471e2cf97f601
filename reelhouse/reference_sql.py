"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file sits beside the operators it checks and computes
the same result as the job of that name (with the jobs' standard
parameters), written independently in DuckDB's dialect over views named
after the tables.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("reelhouse.operators", "reelhouse.plans", "reelhouse.sinks")


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
