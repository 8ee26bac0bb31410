"""Detect anomalies in windows: predict power, evaluate the rules and select the highest score."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.barrier import computed_once
from sunsieve.functions.times import MICROSECOND, SLOT, floor_to
from sunsieve.operators.prediction import PowerModel, default_model
from sunsieve.operators.rules import DEFAULT_THRESHOLDS, NO_ANOMALY, Rule, build_rules
from sunsieve.schemas import SCORES

THRESHOLD_COLUMNS = {
    "thermal_anomaly": "thermal_threshold",
    "irradiance_drop": "irradiance_threshold",
    "inverter_failure": "inverter_threshold",
}


def detect(
    windows: DataFrame, model: PowerModel = default_model, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add or replace the prediction, ``anomaly_type`` and ``anomaly_score``.

    The highest score wins and ties go to the earlier rule; without a positive score the type is
    ``none``. The default rules apply if ``rules`` is empty. Also adds ``fired_rules``, the names of
    all rules that fire, and ``failure``, the error message if scoring failed, in which case the
    type and score are null.
    """
    rules = rules or build_rules()
    predicted = model(windows.drop(*SCORES))
    rules_by_column = {f"_score{i}": rule for i, rule in enumerate(rules)}
    score_exprs = {
        column: F.when(rule.fires, F.coalesce(rule.score, F.lit(float("nan"))))
        for column, rule in rules_by_column.items()
    }

    def label_rules(predicate: str) -> list[Column]:
        return [
            F.when(F.expr(predicate.format(column)), rule.name)
            for column, rule in rules_by_column.items()
        ]

    failure = F.concat(
        F.lit("no score from rule "), F.coalesce(*label_rules("isnan({})"))
    )
    if "model_error" in predicted.columns:
        failure = F.coalesce("model_error", failure)
    max_score = F.expr(
        f"if(failure IS NULL, greatest(0D, {', '.join(rules_by_column)}), NULL)"
    )
    no_anomaly = F.expr(f"if(anomaly_score = 0, '{NO_ANOMALY}', NULL)")
    return (
        predicted.withColumns(score_exprs)
        .transform(computed_once, *rules_by_column)
        .withColumn("failure", failure)
        .withColumn("anomaly_score", max_score)
        .withColumns(
            {
                "anomaly_type": F.coalesce(
                    no_anomaly, *label_rules("{} = anomaly_score")
                ),
                "fired_rules": F.array_compact(F.array(*label_rules("{} IS NOT NULL"))),
            }
        )
        .drop("model_error", *rules_by_column)
    )


def alerts(
    windows: DataFrame, model: PowerModel = default_model, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Score the windows and convert them to alerts with :func:`build_alerts`."""
    return build_alerts(detect(windows, model, rules), rules)


def build_alerts(scored: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Explode each scored window into one row per fired rule, with its score and message."""
    rules = rules or build_rules()
    candidates = [
        F.when(
            rule.fires,
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                rule.score.cast("double").alias("score"),
                (F.lit(rule.name) if rule.message is None else rule.message).alias(
                    "message"
                ),
            ),
        )
        for rule in rules
    ]
    return (
        scored.select("*", F.inline(F.array(*candidates)))
        .filter("rule_name IS NOT NULL")
        .withColumn("is_strongest", F.expr("rule_name <=> anomaly_type"))
    )


def with_thresholds(
    windows: DataFrame, settings: DataFrame, size: timedelta = SLOT
) -> DataFrame:
    """Add the thresholds in effect for each window's plant as of its ``slot_start``.

    This as-of join avoids a many-to-many join: a plant's settings are reduced to the latest change
    before each slot, unioned with its windows, and forward-filled in time order.
    """
    changes = settings.groupBy(
        "plant_id", floor_to("valid_from", size, size - MICROSECOND).alias("slot_start")
    ).agg(
        *(F.expr(f"""
                max(struct(valid_from, setting_id, threshold)) FILTER (WHERE rule_name = '{rule}')
                AS {column}""") for rule, column in THRESHOLD_COLUMNS.items())
    )
    running_window = Window.partitionBy("plant_id").orderBy("slot_start")
    return (
        windows.unionByName(changes, allowMissingColumns=True)
        .withColumns(
            {
                column: F.max(column).over(running_window)
                for column in THRESHOLD_COLUMNS.values()
            }
        )
        .filter("reading_count IS NOT NULL")
        .withColumns(
            {
                column: F.expr(
                    f"if({column} IS NULL, {DEFAULT_THRESHOLDS[rule]}D, {column}.threshold)"
                )
                for rule, column in THRESHOLD_COLUMNS.items()
            }
        )
    )
