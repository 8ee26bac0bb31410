"""Discover the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sunsieve.plans import (
    detection,
    history,
    maintenance,
    models,
    quality,
    reports,
    streams,
    telemetry,
)

MODULES = (
    telemetry,
    detection,
    quality,
    reports,
    maintenance,
    streams,
    history,
    models,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
