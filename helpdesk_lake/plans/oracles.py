"""Reference SQL (DuckDB dialect) for the queries plain SQL can state.

Each statement lives beside the code it checks, as a module constant named
for what it computes; this module only lists them by query name.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from helpdesk_lake.plans import bronze, feed, reports, silver_steps

    out: dict[str, str] = {}
    for module in (silver_steps, feed, bronze, reports):
        out.update(module.REFERENCE_SQL)
    return out
