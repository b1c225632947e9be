"""Reference SQL queries for the jobs, in DuckDB's dialect.

A job's query is stored in `<job>.sql` next to its module. It is an independent implementation that the tests
compare the job against. `${name}` includes another query by its path relative to that directory.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(job: Callable) -> str | None:
    """Return the job's reference query over views named after the raw tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{([\w./]+)\}",
        lambda match: _expand_sql_includes(path.parent / f"{match[1]}.sql"),
        sql,
    )
