"""An optimisation barrier that stops Catalyst from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunsieve.functions import literals


def computed_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Pass the given columns through a single-row generator; they come last in the result.

    Predicate pushdown through a projection inlines a column's expression at every reference in
    the filter. Filters on a generator's output are not pushed below it, which avoids recomputation.
    """
    column_list = ", ".join(map(literals.name, columns))
    return rows.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
