"""DuckDB statements of what the jobs return, kept as .sql files beside them.

Each file is named for the job whose result it states, over the data
folder's tables registered as views under their own names. They serve as an
independent check of the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
