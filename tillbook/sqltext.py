"""Reference DuckDB SQL for the queries.

Each ``NAME.sql`` is stored next to the equivalent Spark implementation, and the tests compare
their results. Within a statement, ``$OTHER`` expands to ``OTHER.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def render_statement(name: str) -> str:
    """Return the SQL for ``name``, recursively inlining referenced statements as subqueries."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_statement(match[1])})", sql
    )
