"""Sunsieve: validation, windowing and fault detection for photovoltaic telemetry on Spark."""

__version__ = "0.2.0"
