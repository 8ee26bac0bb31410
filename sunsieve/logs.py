"""Structured logging: one JSON object per line, so dashboards can query individual fields."""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime

_STANDARD_FIELDS = {*vars(logging.makeLogRecord({})), "message", "asctime"}


class JsonLogFormatter(logging.Formatter):
    """Format records as JSON with time, severity, message and any ``extra`` fields."""

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "time": datetime.fromtimestamp(record.created, UTC).isoformat(),
            "severity": record.levelname,
            "message": super().format(record),
        }
        extra = {
            key: value
            for key, value in vars(record).items()
            if key not in _STANDARD_FIELDS
        }
        return json.dumps(entry | extra, default=str)


def configure_logging(level: str = "INFO") -> None:
    """Configure the package logger to write JSON to stderr."""
    handler = logging.StreamHandler()
    handler.setFormatter(JsonLogFormatter())
    logger = logging.getLogger(__package__)
    logger.handlers = [handler]
    logger.setLevel(level)
