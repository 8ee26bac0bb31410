"""Data quality checks for messages, dead letters, delivery and sensors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunsieve.analytics import dead_letters, delivery, messages, sensors
from sunsieve.plans.dates import ARCHIVE_FIRST_DAY, ARCHIVE_LAST_DAY
from sunsieve.sources.tables import read_table


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contract violations for each rejected message."""
    return messages.reject_reasons(read_table(spark, data_dir, "raw_messages"))


def contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and out-of-range values for each stored contract version."""
    contract_fields = read_table(spark, data_dir, "contract_fields")
    return messages.audit_contracts(
        read_table(spark, data_dir, "raw_messages"), contract_fields
    )


def strict_contract_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plants whose accepted messages would fail strict contract validation."""
    return messages.strict_contract_violations(
        read_table(spark, data_dir, "raw_messages")
    )


def unknown_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: payload fields that the contract does not define."""
    return messages.unknown_fields(read_table(spark, data_dir, "raw_messages"))


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by processing outcome per hour."""
    return messages.count_message_outcomes(read_table(spark, data_dir, "raw_messages"))


def dead_letter_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters by normalised error message."""
    return dead_letters.signatures(read_table(spark, data_dir, "dead_letter_queue"))


def approx_failing_sensors(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find sensors that account for a large share of the dead letters."""
    dead_letter_queue = read_table(spark, data_dir, "dead_letter_queue")
    return dead_letters.failing_sensors(dead_letter_queue, min_percent)


def dead_letter_sample(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return a deterministic sample of dead letters per day and step for manual review."""
    return dead_letters.stratified_sample(
        read_table(spark, data_dir, "dead_letter_queue"), size
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate readings and id collisions between different readings."""
    return delivery.audit_duplicates(read_table(spark, data_dir, "sensor_readings"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data loss that each allowed-lateness threshold would cause."""
    return delivery.lateness_profile(read_table(spark, data_dir, "sensor_readings"))


def window_completeness(
    spark: SparkSession,
    data_dir: str,
    first_day: date = ARCHIVE_FIRST_DAY,
    last_day: date = ARCHIVE_LAST_DAY,
) -> DataFrame:
    """Report daily window completeness and the longest gap for each registered plant."""
    readings = read_table(spark, data_dir, "sensor_readings")
    plants = read_table(spark, data_dir, "plants")
    return delivery.window_completeness(readings, plants, first_day, last_day)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency quantiles per plant and for the fleet."""
    return delivery.delay_quantiles(read_table(spark, data_dir, "sensor_readings"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensor and event counts per hour and per day."""
    return delivery.active_sensors(read_table(spark, data_dir, "sensor_readings"))


def stuck_sensors(
    spark: SparkSession, data_dir: str, min_samples: int = 6
) -> DataFrame:
    """Find sensors that reported identical values in consecutive readings."""
    return sensors.stuck_sensors(
        read_table(spark, data_dir, "sensor_readings"), min_samples
    )


def sensor_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor with the other sensors at the same plant."""
    return sensors.peer_deviation(read_table(spark, data_dir, "sensor_readings"))


def irradiance_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute abrupt irradiance drops to sensor faults or weather."""
    return sensors.irradiance_drop_causes(
        read_table(spark, data_dir, "sensor_readings")
    )


def sensor_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clock skew: sensors whose clocks run ahead or far behind."""
    return sensors.detect_clock_skew(read_table(spark, data_dir, "sensor_readings"))


def unregistered_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered plant ids in the readings and the likely registered match for each."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return delivery.unregistered_plants(readings, read_table(spark, data_dir, "plants"))
