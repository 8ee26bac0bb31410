"""Streaming jobs that maintain alert tables for sustained anomalies and dead-letter spikes.

Each function registers a query on a :class:`StreamJob` and writes to tables with the layout
declared above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.times import MINUTE, floor_to
from sunsieve.operators.detection import detect
from sunsieve.operators.rules import NO_ANOMALY
from sunsieve.operators.windows import Windowing
from sunsieve.sinks.table import TableLayout, Table
from sunsieve.streaming.carry import BatchStateStore
from sunsieve.streaming.job import MicroBatch, StreamJob
from sunsieve.streaming.windows import final_windows

SUSTAINED_ALERTS = TableLayout(
    {
        "plant_id": "string",
        "opened_at": "timestamp",
        "closed_at": "timestamp",
        "anomaly_type": "string",
        "peak_score": "double",
    },
    "opened_date",
    "opened_at",
)


def store_sustained_alerts(
    job: StreamJob,
    readings: DataFrame,
    table: Table,
    open_after: int = 3,
    close_after: int = 2,
    windowing: Windowing = Windowing(),
) -> None:
    """Register a query that upserts alerts for sustained anomalies into ``table``.

    An alert opens after ``open_after`` consecutive anomalous windows and closes after
    ``close_after`` consecutive normal ones. Between batches, the state for each plant is limited to
    the last few windows and the window that opened the current alert.
    """
    state_store = BatchStateStore(job, "alerts")

    def process_batch(batch: MicroBatch) -> None:
        previous_state_df = state_store.load(batch)
        history_df = detect(batch.rows).select(
            "plant_id",
            windowing.end().alias("slot_end"),
            "anomaly_type",
            "anomaly_score",
        )
        history_df = history_df.selectExpr(
            "*", "boolean(NULL) AS signal", "true AS is_new"
        )
        if previous_state_df is not None:
            # Once an alert has closed, its retained windows only count towards streaks.
            retained_df = previous_state_df.filter("carry").withColumns(
                {"signal": F.expr("signal AND still_open"), "is_new": F.lit(False)}
            )
            history_df = history_df.unionByName(retained_df.select(*history_df.columns))
        state_df = state_store.save(
            batch, _track_alert_state(history_df, open_after, close_after)
        )
        updates_df = (
            state_df.filter("opened_at IS NOT NULL")
            .groupBy("plant_id", "opened_at")
            .agg(
                F.expr("max(slot_end) FILTER (WHERE NOT signal) AS closed_at"),
                F.min_by("anomaly_type", "slot_end").alias("anomaly_type"),
                F.max("anomaly_score").alias("peak_score"),
                F.bool_or("is_new").alias("changed"),
            )
            .filter("changed")
        )
        if partitions := table.partitions_of(updates_df):
            table.upsert(updates_df, ["plant_id", "opened_at"], partitions)

    job.for_each_batch("alerts", final_windows(job, readings, windowing), process_batch)


def _track_alert_state(
    history_df: DataFrame, open_after: int, close_after: int
) -> DataFrame:
    """Tag each window with its alert's ``opened_at`` and flag the rows to retain as state.

    ``signal`` is true where a streak of anomalous windows reaches ``open_after``, false where a
    streak of normal windows reaches ``close_after``, and null otherwise. An alert is open while the
    last non-null signal is true. Within an alert, the score is replaced by its running maximum, so
    intermediate windows need not be retained.
    """
    by_plant = Window.partitionBy("plant_id").orderBy("slot_end")
    preceding_rows = by_plant.rowsBetween(Window.unboundedPreceding, -1)
    is_anomalous = F.col("anomaly_type") != NO_ANOMALY

    def has_streak(condition: Column, length: int) -> Column:
        return F.count_if(condition).over(by_plant.rowsBetween(1 - length, 0)) == length

    signal = (
        F.when(~F.col("is_new"), F.col("signal"))
        .when(has_streak(is_anomalous, open_after), True)
        .when(has_streak(~is_anomalous, close_after), False)
    )
    last_open_ts = F.max(F.expr("if(signal AND was_open IS NOT TRUE, slot_end, NULL)"))
    by_alert = Window.partitionBy("plant_id", "opened_at").orderBy("slot_end")
    is_recent = F.lead("slot_end", max(open_after, close_after)).over(by_plant).isNull()
    return (
        history_df.withColumn("signal", signal)
        .withColumn("was_open", F.last("signal", ignorenulls=True).over(preceding_rows))
        .withColumn(
            "opened_at",
            F.when(F.expr("signal OR was_open"), last_open_ts.over(by_plant)),
        )
        .withColumn(
            "still_open",
            F.min("signal").over(Window.partitionBy("plant_id", "opened_at")),
        )
        .withColumns(
            {
                "anomaly_score": F.max("anomaly_score").over(by_alert),
                "carry": is_recent | F.expr("still_open AND slot_end = opened_at"),
            }
        )
    )


DEAD_LETTER_RATES = TableLayout(
    {"minute_start": "timestamp", "error_count": "bigint", "alert": "boolean"},
    "failure_date",
    "minute_start",
)
MAX_DEAD_LETTERS_PER_MINUTE = 100


def store_dead_letter_rates(
    job: StreamJob,
    dead_letters: DataFrame,
    rates: Table,
    alerts: Table,
    limit: int = MAX_DEAD_LETTERS_PER_MINUTE,
) -> None:
    """Upsert per-minute counts into ``rates``, and those above ``limit`` into ``alerts``.

    There is no watermark, so dead letters are counted however late they arrive. The state is one
    counter per minute.
    """
    counts_df = (
        dead_letters.groupBy(
            floor_to("failure_timestamp", MINUTE).alias("minute_start")
        )
        .agg(F.count("*").alias("error_count"))
        .withColumn("alert", F.col("error_count") > limit)
    )

    def process_batch(batch: MicroBatch) -> None:
        for table, updates_df in (
            (rates, batch.rows),
            (alerts, batch.rows.filter("alert")),
        ):
            if partitions := table.partitions_of(updates_df):
                table.upsert(updates_df, ["minute_start"], partitions)

    job.for_each_batch("rates", counts_df, process_batch, output_mode="update")
