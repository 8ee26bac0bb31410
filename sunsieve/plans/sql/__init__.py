"""Independent reference implementations of the queries in DuckDB SQL over the input tables.

The statements favour clear correctness over performance, and the tests compare each query with
the file of the same name. ``${name}`` inlines another file as a subquery; files that start with
an underscore are only used as subqueries.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in file_names if name.endswith(".sql") and name[0] != "_"
    )


def get_query_sql(name: str) -> str:
    """Return a query's SQL with all subquery placeholders expanded recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_query_sql(match[1])})", template
    )
