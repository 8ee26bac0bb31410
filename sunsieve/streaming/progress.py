"""Record a streaming job's progress metrics and the lag alerts derived from them."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import UTC, datetime

from sunsieve.analytics.monitoring import lag_alerts
from sunsieve.functions.times import to_epoch_micros
from sunsieve.schemas import JOB_PROGRESS
from sunsieve.sinks.table import TableLayout, Table
from sunsieve.streaming.job import ROW_COUNTER, TOO_LATE_COUNTER, MicroBatch, StreamJob
from sunsieve.streaming.ledger import QueryProgress

REJECTED_COUNTER = "rejected"

PROGRESS = TableLayout(
    {
        "run_number": "int",
        **JOB_PROGRESS,
        "rejected_total": "bigint",
        "too_late_total": "bigint",
    },
    "sample_date",
    "sampled_at",
)
LAG_ALERTS = TableLayout(
    {
        "job_id": "bigint",
        "sampled_at": "timestamp",
        "alert_type": "string",
        "observed": "double",
    },
    "sample_date",
    "sampled_at",
)


@dataclass(frozen=True)
class Monitor:
    """Writes a job's progress samples and lag alerts to their tables.

    A job is identified by its checkpoint directory. Its counters reset on every run.
    """

    samples: Table
    alerts: Table

    def batch_started(self, job: StreamJob, batch: MicroBatch) -> None:
        """Record a sample at the start of a batch. The backlog is unknown when rate-limited."""
        backlog = (
            None
            if job.paced and batch.counts[ROW_COUNTER]
            else batch.counts[ROW_COUNTER]
        )
        self._record(
            job, batch.load_id, batch.started, batch.tally, batch.oldest, backlog
        )

    def caught_up(self, job: StreamJob, last_progress: QueryProgress) -> None:
        """Record the final sample of a run, with a backlog of zero."""
        progress = last_progress.plus(job.run_number, last_progress.clock, None, {})
        self._record(
            job,
            f"{_derive_job_id(job)}-run-{progress.run}",
            datetime.now(UTC),
            progress,
            None,
            0,
        )

    def _record(
        self,
        job: StreamJob,
        load_id: str,
        sampled_at: datetime,
        progress: QueryProgress,
        oldest_micros: int | None,
        backlog: int | None,
    ) -> None:
        totals = (
            progress.in_run.get(name, 0)
            for name in (ROW_COUNTER, REJECTED_COUNTER, TOO_LATE_COUNTER)
        )
        timestamps = to_epoch_micros(sampled_at), oldest_micros, progress.latest
        values = zip(
            (progress.run, _derive_job_id(job), *timestamps, backlog, *totals),
            PROGRESS.columns.items(),
        )
        sample_df = job.spark.range(1, numPartitions=1).selectExpr(
            *(
                f"{_to_sql_literal(value, data_type)} AS {name}"
                for value, (name, data_type) in values
            )
        )
        self.samples.append(sample_df, load_id, at_most=1)
        self.alerts.append(lag_alerts(sample_df), load_id, at_most=1)


def _derive_job_id(job: StreamJob) -> int:
    return int.from_bytes(
        hashlib.sha256(job.checkpoint.rstrip("/").encode()).digest()[:7]
    )


def _to_sql_literal(value: int | None, data_type: str) -> str:
    literal = "bigint(NULL)" if value is None else f"{value}L"
    return f"timestamp_micros({literal})" if data_type == "timestamp" else literal
