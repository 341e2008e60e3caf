"""Runnable jobs: each takes a session and the folder holding the project tables
(``flow_samples``, ``members``, ``member_votes``, ``capture_lines``, ``bot_flows``,
``stream_records`` as Parquet) and returns a DataFrame.

Some jobs also accept an output folder for the tables they land (models,
ledgers, quarantines); when none is given they use a fresh folder under the
session's shared checkpoint folder.

Reference SQL for the jobs whose result SQL can state lives in ``sql/`` beside
this package, one file per job, and is used by the tests.
"""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
