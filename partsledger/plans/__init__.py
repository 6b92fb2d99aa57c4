"""Runnable jobs: each function takes a session and an ERP snapshot folder and
returns the job's result as a lazy DataFrame.

Some jobs have an independent SQL statement of their result, kept as
``<job>.sql`` beside these modules (DuckDB dialect, tables registered as views
under their own names). The test suite runs both and compares them. Where a
statement needs another one, or common table expressions that several share
(folder ``steps``), it names the file in double braces.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result, with the files it names filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{([\w/]+)\}\}", lambda named: result_sql(named[1]).strip(), text)


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
