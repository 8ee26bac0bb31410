"""Format Python values as Spark SQL literals and identifiers, for logic that is clearer in SQL."""

from __future__ import annotations

from collections.abc import Iterable


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def texts(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(text(value) for value in values)


def double(value: float) -> str:
    """Return a double literal. Spark SQL would parse a bare ``0.25`` as a decimal."""
    return f"double('{float(value)!r}')"


def name(identifier: str) -> str:
    """Quote a column name with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def double_or_column(value: float | str) -> str:
    """Format a number as a double literal, or a string as a quoted column name."""
    return name(value) if isinstance(value, str) else double(value)
