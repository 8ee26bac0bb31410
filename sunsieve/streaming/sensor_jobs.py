"""Reading- and sensor-level streaming jobs: deduplication, live status and outage detection.

Each function registers its query on a :class:`StreamJob` and writes to a table with the layout
declared above the function.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.times import HOUR, to_micros, to_epoch_micros, utc_date
from sunsieve.schemas import SENSOR_KEY, SENSOR_READINGS
from sunsieve.sinks.table import TableLayout, Table
from sunsieve.streaming.carry import BatchStateStore
from sunsieve.streaming.job import ROW_COUNTER, MicroBatch, StreamJob
from sunsieve.streaming.ledger import MAX_TIMESTAMP_MICROS

UNIQUE_READINGS = TableLayout(SENSOR_READINGS, "event_date", "event_ts")


def store_unique_readings(job: StreamJob, readings: DataFrame, table: Table) -> None:
    """Deduplicate readings by ``event_id``, keeping the earliest published.

    Ties go to the lowest values in the remaining columns. IDs never expire from the state, so
    duplicates are removed however far apart they arrive. The state holds only per-ID metadata,
    such as when an ID was seen and its event dates, not the readings themselves.

    Writes are normally append-only. If a later batch contains a different version with the same
    or an earlier publish time, it is compared with the stored one. Only that ID's date partitions
    are read and, if necessary, rewritten.
    """
    value_cols = [
        name for name in SENSOR_READINGS if name not in ("event_id", "publish_ts")
    ]
    reading_struct = F.struct("publish_ts", *value_cols)
    tracking_cols = {
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        "batch_time": F.current_timestamp(),
        # xxhash64 skips nulls, so include a null flag for each column.
        "version": F.xxhash64(reading_struct, *map(F.isnull, value_cols)),
    }
    history_df = (
        readings.withColumns(tracking_cols)
        .groupBy("event_id")
        .agg(
            F.struct(
                F.expr("min(batch_time) = max(batch_time) AS is_new"),
                F.expr("min(version) < max(version) AS varies"),
                F.min("publish_ts").alias("earliest"),
                F.collect_set(utc_date("event_ts")).alias("days"),
            ).alias("history")
        )
    )
    has_conflict = F.expr("history.varies AND NOT history.is_new")

    def process_batch(batch: MicroBatch) -> None:
        deduplicated_df = (
            batch.rows.groupBy("event_id")
            .agg(F.min("reading").alias("reading"), F.max("history").alias("history"))
            .select("*", "reading.*")
        )
        table.append(
            deduplicated_df.filter("history.is_new"),
            batch.load_id,
            batch.counts[ROW_COUNTER],
        )
        if batch.counts["in_doubt"]:
            candidates_df = deduplicated_df.filter(has_conflict).filter(
                "publish_ts = history.earliest"
            )
            stored_df = table.read(_collect_distinct_days(candidates_df)).select(
                "event_id", reading_struct.alias("stored")
            )
            updates_df = candidates_df.join(stored_df, "event_id").filter(
                "reading < stored"
            )
            if partitions := _collect_distinct_days(updates_df):
                table.upsert(updates_df, ["event_id"], partitions)

    incoming_df = readings.select("event_id", reading_struct.alias("reading"))
    combined_df = history_df.unionByName(incoming_df, allowMissingColumns=True)
    job.for_each_batch(
        "unique",
        combined_df,
        process_batch,
        "update",
        counted={"in_doubt": has_conflict},
    )


def _collect_distinct_days(df: DataFrame) -> list[str]:
    days_df = (
        df.selectExpr("explode(history.days) AS day")
        .selectExpr("string(day)")
        .distinct()
    )
    return [day for (day,) in days_df.collect()]


# The latest reading is the maximum over these columns, compared in this order.
_LATEST_READING_COLUMNS = (
    "event_ts",
    "publish_ts",
    "event_id",
    "lmd_ghi",
    "power_mw",
    "module_temp_c",
)

SENSOR_STATUS = TableLayout(
    {
        "plant_id": "string",
        "sensor_id": "string",
        "event_id": "string",
        "event_ts": "timestamp",
        "publish_ts": "timestamp",
        "lmd_ghi": "double",
        "power_mw": "double",
        "module_temp_c": "double",
        "first_event_ts": "timestamp",
        "reading_count": "bigint",
    },
    "sensor_bucket",
    "event_ts",
    tuple(SENSOR_KEY),
    buckets=16,
)


def store_sensor_status(job: StreamJob, readings: DataFrame, table: Table) -> None:
    """Upsert one row per sensor with its latest reading, regardless of arrival order.

    Running totals are kept in streaming state and only their current values are written, so
    reprocessing a batch is idempotent. Only buckets that contain updated sensors are rewritten.
    """
    status_df = (
        readings.groupBy(*SENSOR_KEY)
        .agg(
            F.max(F.struct(*_LATEST_READING_COLUMNS)).alias("latest"),
            F.min("event_ts").alias("first_event_ts"),
            F.count("*").alias("reading_count"),
        )
        .select(*SENSOR_KEY, "latest.*", "first_event_ts", "reading_count")
    )
    job.for_each_batch(
        "status",
        status_df,
        lambda batch: table.upsert(
            batch.rows, SENSOR_KEY, table.partitions_of(batch.rows)
        ),
        output_mode="update",
    )


OUTAGES = TableLayout(
    {
        "plant_id": "string",
        "sensor_id": "string",
        "last_heard": "timestamp",
        "back_at": "timestamp",
        "silent_seconds": "double",
    },
    "outage_date",
    "last_heard",
)


def store_outages(
    job: StreamJob,
    readings: DataFrame,
    table: Table,
    patience: timedelta = HOUR,
    watch_until: datetime | None = None,
) -> None:
    """Open an outage when a sensor is inactive longer than ``patience``; close it on recovery.

    Inactivity is measured against the job clock, capped at ``watch_until``. A job that will be
    drained needs this cap: draining advances the clock to the maximum timestamp, at which every
    sensor would time out.
    """
    state_store = BatchStateStore(job, "outages")
    timeout_micros = to_micros(patience)
    cutoff_micros = (
        MAX_TIMESTAMP_MICROS if watch_until is None else to_epoch_micros(watch_until)
    )

    def process_batch(batch: MicroBatch) -> None:
        spans_df = state_store.plus(
            batch, _aggregate_activity_spans(batch.rows, timeout_micros), "carry"
        )
        state_df = state_store.save(batch, _with_span_state(spans_df, batch.clock))

        closed_df = state_df.filter(
            f"due AND first - heard_before > {timeout_micros}"
        ).selectExpr(
            *SENSOR_KEY,
            "timestamp_micros(heard_before) AS last_heard",
            "timestamp_micros(first) AS back_at",
            "(first - heard_before) / 1e6 AS silent_seconds",
        )
        range_start = min(batch.since, cutoff_micros)
        range_end = min(batch.clock, cutoff_micros)
        opened_df = state_df.filter(
            f"due AND carry AND last + {timeout_micros} >= {range_start} AND last + {timeout_micros} < {range_end}"
        ).selectExpr(*SENSOR_KEY, "timestamp_micros(last) AS last_heard")
        changes_df = closed_df.unionByName(opened_df, allowMissingColumns=True)
        if partitions := table.partitions_of(changes_df):
            table.upsert(changes_df, [*SENSOR_KEY, "last_heard"], partitions)

    activity_df = readings.select(*SENSOR_KEY, "publish_ts")
    job.for_each_batch("outages", activity_df, process_batch, clocked_by="publish_ts")


def _aggregate_activity_spans(readings: DataFrame, timeout_micros: int) -> DataFrame:
    """Return the first and last arrival, in epoch microseconds, per sensor and time bucket.

    Buckets are one timeout long, so an outage cannot fall entirely within one.
    """
    return (
        readings.withColumn("heard", F.unix_micros("arrived"))
        .groupBy(
            *SENSOR_KEY, F.expr(f"heard - pmod(heard, {timeout_micros}) AS period")
        )
        .agg(F.min("heard").alias("first"), F.max("heard").alias("last"))
        .drop("period")
    )


def _with_span_state(spans_df: DataFrame, clock_micros: int) -> DataFrame:
    """Add each span's previous arrival time (``heard_before``) and ``due`` and ``carry`` flags.

    A span is due once the clock reaches its start. ``carry`` marks the spans to retain in state:
    each sensor's last due span, extended to its last-seen time, and any spans that are still
    ahead of the clock.
    """
    sensor_window = Window.partitionBy(*SENSOR_KEY).orderBy("first", "last")
    preceding_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    return spans_df.withColumns(
        {
            "heard_before": F.max("last").over(preceding_window),
            "due": F.col("first") <= clock_micros,
            "carry": F.coalesce(
                F.lead("first").over(sensor_window) > clock_micros, F.lit(True)
            ),
        }
    ).withColumn("last", F.greatest("last", "heard_before"))
