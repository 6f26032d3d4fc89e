"""Load each query's reference implementation, written in DuckDB SQL over the input tables.

The statements define the expected results with no regard for scale, and the tests check the Spark
jobs against them. ``@name`` in a statement expands to the common table expressions in
``plans/sql_fragments/name.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent / "plans" / "sql_fragments"


def load_plain_sql(query: Callable) -> str | None:
    """Load the ``.sql`` file next to the query's module, or return None if there isn't one."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_fragments(path) if path.exists() else None


def _expand_fragments(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").rstrip()
    return re.sub(
        r"@(\w+)",
        lambda match: _expand_fragments(_FRAGMENTS_DIR / f"{match[1]}.sql"),
        sql,
    )
