"""Reference SQL for the queries, one ``<query>.sql`` file each.

Each file states in plain SQL what its query returns, over the tables
registered as views under their names.  Tests run them in DuckDB and compare
the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
