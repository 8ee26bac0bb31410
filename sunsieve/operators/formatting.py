"""Format scored windows as telemetry table rows, routing invalid ones to dead letters."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunsieve.functions.ids import content_id
from sunsieve.operators import dead_letters
from sunsieve.schemas import METRICS

REQUIRED_COLUMNS = ["plant_id", *METRICS, "anomaly_type", "anomaly_score"]


class FormatResult(NamedTuple):
    """Valid rows and dead letters. Each scored window appears in exactly one of them."""

    rows: DataFrame
    dead_letters: DataFrame


def is_invalid_window() -> Column:
    """Return a predicate matching the scored windows that will be dead-lettered."""
    return F.expr(
        " OR ".join(
            ["failure IS NOT NULL", *(f"{name} IS NULL" for name in REQUIRED_COLUMNS)]
        )
    )


def format_windows(scored: DataFrame) -> FormatResult:
    """Add event ids and ingestion timestamps to scored windows, and split off the failures.

    Windows without a ``pane_index`` column are complete, so each is treated as a single pane 0.
    """
    if "pane_index" not in scored.columns:
        scored = scored.withColumn("pane_index", F.lit(0))
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is required'" for name in REQUIRED_COLUMNS
    )
    validated = scored.filter("failure IS NULL").withColumn(
        "failure", F.expr(f"CASE {null_checks} END")
    )
    valid_rows = validated.filter("failure IS NULL").withColumns(
        {
            "event_id": content_id("plant_id", "pane_index", *METRICS),
            "ingestion_timestamp": F.current_timestamp(),
        }
    )
    return FormatResult(
        valid_rows.drop("failure"),
        dead_letters.union(
            dead_letters.from_failed_windows(scored, dead_letters.DETECT_STEP),
            dead_letters.from_failed_windows(validated, dead_letters.FORMAT_STEP),
        ),
    )
