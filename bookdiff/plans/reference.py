"""Reference SQL of the queries, for checking the Spark plans against.

Each ``<query>.sql`` beside this module states in plain SQL (DuckDB
dialect, with the input tables as views under their own names) what the
query of the same name in :mod:`bookdiff.plans.book` or
:mod:`bookdiff.plans.runs` returns with its default parameters.  ``@name``
stands for the text of ``name.sql``, such as the shared CTEs in
``snapshot_ctes.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
SHARED = "snapshot_ctes"

# Jobs whose stored (and returned) rows are exactly another query's result
# with the same defaults: job name -> the query whose SQL states them.
STORED_AS = {
    "delta_run": "line_deltas",
    "delta_rebuild": "line_deltas",
    "delta_backfill": "delta_history",
    "delta_csv_export": "delta_history",
}


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text().strip()
    return re.sub(r"@(\w+)", lambda used: reference_sql(used[1]), text)


def reference_queries() -> dict[str, str]:
    out = {p.stem: reference_sql(p.stem) for p in sorted(HERE.glob("*.sql")) if p.stem != SHARED}
    out.update({job: reference_sql(query) for job, query in STORED_AS.items()})
    return out
