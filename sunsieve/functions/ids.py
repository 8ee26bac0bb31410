"""Deterministic row IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_id(*columns: str) -> Column:
    """Hash the given columns into a UUID-formatted ID that is stable across recomputation."""
    row_json = f"""to_json(struct({", ".join(columns)}),
        map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"""
    return F.regexp_replace(
        F.md5(F.expr(row_json)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
