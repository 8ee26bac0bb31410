"""Default dates for the predefined queries, fixed so that results are reproducible."""

from datetime import UTC, date, datetime

NOW = datetime(2025, 6, 15, 18, tzinfo=UTC)

# Readings archive: date range, end timestamp, and cutoff for labelled training data.
ARCHIVE_FIRST_DAY = date(2025, 6, 12)
ARCHIVE_LAST_DAY = date(2025, 6, 13)
ARCHIVE_END = datetime(2025, 6, 14, tzinfo=UTC)
ARCHIVE_HOLDOUT = datetime(2025, 6, 13, tzinfo=UTC)

# Station history: reporting range and training data cutoff.
HISTORY_FROM = datetime(2025, 3, 4, tzinfo=UTC)
HISTORY_TO = datetime(2025, 3, 13, tzinfo=UTC)
HISTORY_HOLDOUT = datetime(2025, 3, 13, tzinfo=UTC)

# Stop time for the live job in a restart drill, chosen to fall mid-window.
PLANNED_STOP = datetime(2025, 6, 16, 0, 7, tzinfo=UTC)
