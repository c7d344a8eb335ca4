"""The banking model: curation, gold tables, warehouse loads, normalised
model, quality checks, and the lake and warehouse runs.

``reference_sql(name)`` returns the plain SQL statement (over the five source
tables registered as views under their own names) that states what a job
returns, where SQL can state it; tests compare the Spark jobs with it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The SQL for ``name`` with every ``{{other}}`` include expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body).strip().rstrip(";")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
