"""Reference SQL for the batch jobs, one ``.sql`` file per job in ``sql/``.

Each file states what its job returns as a plain SQL query over the feeds
registered as views under their table names (``taxi_rides``, ``taxi_fares``,
``persons``, ``text_lines``, ``data_words``, ``control_words``,
``account_transactions``), in the DuckDB dialect.  The test suite runs the
jobs on Spark and the SQL on DuckDB over the same files and compares the
rows.  Jobs whose result is an estimate, a model or a random sample, or whose
text depends on JVM number formatting, have no file.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
