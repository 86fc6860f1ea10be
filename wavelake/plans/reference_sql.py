"""Reference SQL (DuckDB dialect) stating what some record-level queries return.

Each statement reads the survey tables as views under their names. They are
independent statements of the same rules as the Spark operators, used by the
tests to compare results on the same tables.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, one ``<query>.sql`` file per query beside the jobs."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
