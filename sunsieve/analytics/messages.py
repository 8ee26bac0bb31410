"""Audits of raw messages: rejection reasons, contract violations and processing outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.contract import MESSAGE_CONTRACT, Contract
from sunsieve.functions import json_text, literals
from sunsieve.functions.barrier import computed_once
from sunsieve.functions.times import HOUR, floor_to
from sunsieve.operators import parsing
from sunsieve.operators.windows import Windowing, with_window_key


def reject_reasons(messages: DataFrame) -> DataFrame:
    """Return one row per rejected message and invalid field, with a stable reason code."""
    rejected = parsing.parse_messages(messages).rejected
    return rejected.select("message_id", F.inline("faults")).distinct()


def audit_contracts(messages: DataFrame, contract_fields: DataFrame) -> DataFrame:
    """Count missing and out-of-range values for each field of each stored contract version.

    All JSON objects are audited, valid or not. Messages are parsed once and their fields are joined
    to the rules before any shuffle, so each task emits one row of partial counts per rule.
    """
    # Append a null-key sentinel to each message to count the total number of audited messages.
    entries_sql = (
        f"inline(array_append({json_text.entries('members')}, NULL)) AS (name, value)"
    )
    observed_fields = (
        parsing.parse_json_objects(messages)
        .selectExpr(entries_sql)
        .selectExpr(
            f"{json_text.string_value('name')} AS key",
            f"nanvl(double({json_text.number_text('value')}), NULL) AS number",
        )
        .transform(computed_once, "key", "number")
    )
    conditions = {
        "seen": "true",
        "below": "number < min_value",
        "above": "number > max_value",
    }
    counts = (
        observed_fields.join(contract_fields, F.expr("key = field_name"), "left")
        .groupBy("field_id", F.isnull("key").alias("is_total"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    audited_count = F.zeroifnull(
        F.sum(F.expr("if(is_total, seen, 0)")).over(Window.partitionBy())
    )
    return (
        counts.join(contract_fields, "field_id", "full")
        .withColumn("audited_count", audited_count)
        .filter("field_id IS NOT NULL")
        .selectExpr(
            "field_id",
            "contract_version",
            "field_name",
            "audited_count",
            "if(is_required, audited_count - zeroifnull(seen), 0) AS missing_count",
            "zeroifnull(below) AS below_count",
            "zeroifnull(above) AS above_count",
        )
    )


def strict_contract_violations(messages: DataFrame) -> DataFrame:
    """Count accepted messages that would fail strict validation, per plant and violation."""
    # Append a null sentinel to each message's gaps to count the plant's total accepted messages.
    counts = (
        parsing.validate(messages)
        .filter("is_valid")
        .selectExpr("plant_id", "explode(array_append(gaps, NULL)) AS gap")
        .groupBy("plant_id", "gap")
        .agg(F.count("*").alias("message_count"))
    )
    accepted_count = F.max("message_count").over(Window.partitionBy("plant_id"))
    return counts.withColumn("share", F.col("message_count") / accepted_count).filter(
        "gap IS NOT NULL"
    )


def unknown_fields(
    messages: DataFrame, contract: Contract = MESSAGE_CONTRACT
) -> DataFrame:
    """Report counts and first/last seen times for unknown top-level keys, by JSON type."""
    # Messages matching the plain pattern contain only known keys, so skip parsing them.
    is_plain = (
        F.col("payload").cast("string").rlike(parsing.plain_message_pattern(contract))
    )
    known_keys = literals.texts(field.name for field in contract)
    plant_id_sql = json_text.string_value(json_text.get_member("members", "'plant_id'"))
    return (
        parsing.parse_json_objects(messages.filter(~is_plain))
        .selectExpr(
            "*",
            f"explode(array_except({json_text.keys('members')}, array({known_keys}))) key",
        )
        .groupBy(
            F.col("key").alias("field_name"),
            F.expr(
                f"{json_text.type_name(json_text.get_member('members', 'key'))} AS json_type"
            ),
        )
        .agg(
            F.count_distinct("message_id").alias("message_count"),
            F.count_distinct(F.expr(plant_id_sql)).alias("plant_count"),
            F.min("publish_ts").alias("first_seen"),
            F.max("publish_ts").alias("last_seen"),
        )
    )


def count_message_outcomes(
    messages: DataFrame, window_config: Windowing = Windowing()
) -> DataFrame:
    """Count messages per arrival hour by outcome: rejected, on time, late or too late."""
    outcome = (
        F.when(~F.col("is_valid"), "rejected")
        .when(F.col("publish_ts") < window_config.end(), "on_time")
        .when(F.col("publish_ts") < window_config.expiry(), "late")
        .otherwise("too_late")
    )
    outcomes = ("rejected", "on_time", "late", "too_late")
    return (
        with_window_key(parsing.validate(messages), window_config.size)
        .withColumn("fate", outcome)
        .groupBy(floor_to("publish_ts", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS received"),
            F.expr("count(*) - count(DISTINCT message_id) AS redelivered"),
            *(F.expr(f"count_if(fate = '{name}') AS {name}") for name in outcomes),
        )
    )
