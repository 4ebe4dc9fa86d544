"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file in this folder computes a query's result straight
from the exported tables, registered as views under their table names.
The tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
