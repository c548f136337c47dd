"""Reference implementations of the jobs in single-node SQL (DuckDB) over views of the input tables.

The queries are in the ``sql`` folders next to the jobs. They favour simplicity over scalability,
so they serve as both a readable specification and an independent test oracle.
"""

import re
from functools import cache
from pathlib import Path


@cache
def available_sql() -> dict[str, Path]:
    """Return SQL file paths keyed by job name or shared subquery name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load a query, recursively expanding each ``{other_name}`` placeholder into a subquery."""
    sql = available_sql()[name].read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
