"""Reference SQL for the queries plain SQL can state, one ``.sql`` file per query.

The files are written for DuckDB over views named like the tables (posts,
post_comments, forum_users, badges, bean_samples).  They restate each query's
definition in a second engine and serve as its test.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
