"""Persist a streaming query's counters next to its checkpoint so they survive restarts."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from posixpath import basename

from pyspark.sql import SparkSession

from sunsieve import files

# Sentinels in epoch microseconds, earlier and later than any possible message timestamp.
MIN_TIMESTAMP_MICROS = -(10**17)
MAX_TIMESTAMP_MICROS = 3 * 10**17


@dataclass(frozen=True)
class QueryProgress:
    """A query's cumulative progress after a batch.

    ``run`` is the number of the job run that first read the batch. ``in_run`` holds the counts for
    that run and ``overall`` those for all runs. ``clock`` and ``latest``, the latest row arrival
    time, are in microseconds.
    """

    run: int = 0
    clock: int = MIN_TIMESTAMP_MICROS
    latest: int | None = None
    in_run: Mapping[str, int] = field(default_factory=dict)
    overall: Mapping[str, int] = field(default_factory=dict)

    def plus(
        self, run: int, clock: int, latest: int | None, counts: Mapping[str, int]
    ) -> QueryProgress:
        """Return the progress updated with one more batch."""
        return QueryProgress(
            run,
            max(self.clock, clock),
            max({self.latest, latest} - {None}, default=None),
            dict(Counter(self.in_run if run == self.run else {}) + Counter(counts)),
            dict(Counter(self.overall) + Counter(counts)),
        )


class BatchLog:
    """A progress log with one small file per batch. Retries reuse the existing entry."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._spark, self._folder = spark, log_dir
        self._written: list[files.ManagedFile] = []

    def before(self, batch_id: float = float("inf")) -> QueryProgress:
        """Return the latest progress logged before ``batch_id``, by default the latest overall."""
        logged_ids = map(
            int, map(basename, files.glob(self._spark, f"{self._folder}/[0-9]*"))
        )
        last_id = max(
            (logged_id for logged_id in logged_ids if logged_id < batch_id),
            default=None,
        )
        return QueryProgress() if last_id is None else self._read(last_id)

    def enter(self, batch_id: int, progress: QueryProgress) -> QueryProgress:
        """Record a batch's progress unless it is already logged, and return the stored entry."""
        if files.exists(self._spark, f"{self._folder}/{batch_id}"):
            return self._read(batch_id)
        entry = json.dumps(asdict(progress))
        self._written.append(
            files.write_new_file(self._spark, self._folder, str(batch_id), entry)
        )
        while len(self._written) > 2:
            self._written.pop(0).discard()
        return progress

    def _read(self, batch_id: int) -> QueryProgress:
        return QueryProgress(
            **json.loads(files.read_text(self._spark, f"{self._folder}/{batch_id}"))
        )
