"""Reference implementations of the corpus queries in DuckDB SQL over the ``documents`` table."""

from __future__ import annotations

from importlib.resources import files


def load_statement(name: str) -> str:
    """Read the SQL statement from ``<name>.sql`` in this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
