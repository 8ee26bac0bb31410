"""Dead-letter analysis: error signatures, frequently failing sensors and stratified samples."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunsieve import workspace
from sunsieve.functions import json_text, literals
from sunsieve.functions.times import utc_date
from sunsieve.operators.parsing import parse_json_objects
from sunsieve.schemas import SENSOR_KEY


def error_signature(error_col: str) -> Column:
    """Normalize an error message: lowercase ASCII, mask numbers as ``#``, collapse whitespace."""
    lowered = F.translate(error_col, ascii_uppercase, ascii_lowercase)
    return F.trim(
        F.regexp_replace(F.regexp_replace(lowered, "[0-9]+", "#"), "[ \t\r\n]+", " ")
    )


def signatures(dead_letters: DataFrame) -> DataFrame:
    """Count distinct dead letters per step and error signature, with their share of the step."""
    signature_counts = (
        dead_letters.select(
            "event_id",
            "failed_step",
            "failure_timestamp",
            error_signature("error_message").alias("signature"),
            # Payloads are only compared for equality, so hash them to reduce shuffle size.
            F.unhex(F.sha2("original_payload", 256)).alias("payload_digest"),
        )
        .distinct()
        .groupBy("failed_step", "signature")
        .agg(
            F.count("*").alias("error_count"),
            F.count_distinct("payload_digest").alias("payload_count"),
            F.min("failure_timestamp").alias("first_error"),
            F.max("failure_timestamp").alias("last_error"),
        )
    )
    step_totals = dead_letters.groupBy("failed_step").agg(
        F.count_distinct("event_id").alias("total")
    )
    return (
        signature_counts.join(step_totals, "failed_step")
        .withColumn("step_share", F.expr("error_count / total"))
        .drop("total")
    )


def failing_sensors(dead_letters: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return sensors with at least ``min_percent`` of the dead letters traceable to a sensor.

    Sensor cardinality is far below the number of dead letters, so a full aggregation costs no more
    than a sketch would, and ``failure_estimate`` is exact.
    """
    key_exprs = (
        json_text.get_member("members", literals.text(key)) for key in SENSOR_KEY
    )
    sensors = parse_json_objects(dead_letters, "original_payload").selectExpr(
        *(
            f"{json_text.string_value(value)} AS {key}"
            for key, value in zip(SENSOR_KEY, key_exprs)
        )
    )
    counts = workspace.checkpoint_dataframe(
        sensors.dropna()
        .groupBy(*SENSOR_KEY)
        .agg(F.count("*").alias("failure_estimate"))
    )
    total = counts.agg(F.sum("failure_estimate")).scalar()
    return counts.withColumn("traceable_count", total).filter(
        F.col("failure_estimate") * 100 >= F.col("traceable_count") * min_percent
    )


def stratified_sample(dead_letters: DataFrame, sample_size: int = 5) -> DataFrame:
    """Sample up to ``sample_size`` dead letters per day and step, deterministically by hash."""
    stratum_cols = ["failure_date", "failed_step"]
    ids = (
        dead_letters.withColumn("failure_date", utc_date("failure_timestamp"))
        .select("event_id", *stratum_cols)
        .distinct()
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(F.sha2("event_id", 256))
    sampled_ids = (
        ids.withColumn("position", F.row_number().over(sample_window))
        .filter(F.col("position") <= sample_size)
        .join(
            ids.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_size")),
            stratum_cols,
        )
    )
    # Only ids have been shuffled so far. Join the large text columns back for the sampled ids only.
    texts = dead_letters.select("event_id", "original_payload", "error_message")
    return (
        texts.join(workspace.stage_as_parquet(sampled_ids, "sampled-ids"), "event_id")
        .select(
            "event_id",
            *stratum_cols,
            "original_payload",
            "error_message",
            "stratum_size",
        )
        .distinct()
    )
