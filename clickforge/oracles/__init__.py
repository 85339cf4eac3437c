"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file lives beside the code of the query it checks and
computes that query's result directly from the tables (registered as views
under their names), without the Spark code path, so the two can be
compared.  Clock-dependent files use the default run clock
2025-06-29T01:00:00Z (business day 2025-06-29, Hong Kong midnight
2025-06-28T16:00:00Z).
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("clickforge.plans", "clickforge.reports", "clickforge.operators", "clickforge.streaming")


def _collect() -> dict[str, str]:
    found = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text()
    return found


ORACLE_SQL = _collect()
