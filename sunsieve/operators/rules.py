"""Anomaly rules: conditions and scores over a window's metrics and its predicted power.

A threshold is either a number or the name of a column with per-window thresholds. A null threshold
disables the rule for that window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunsieve.functions.literals import double_or_column

NO_ANOMALY = "none"

# Default rules in order of precedence. Threshold units: degrees C, W/m^2, fraction of prediction.
DEFAULT_THRESHOLDS = {
    "thermal_anomaly": 85.0,
    "irradiance_drop": 50.0,
    "inverter_failure": 0.25,
}

# Alert templates use the Spanish wording that operators are familiar with.
THERMAL_ALERT_TEMPLATE = "Temperatura media del módulo (%.1f°C) excede umbral de %s°C"
IRRADIANCE_ALERT_TEMPLATE = (
    "GHI medio (%.1f W/m²) anormalmente bajo con potencia activa (%.2f MW)"
)
INVERTER_ALERT_TEMPLATE = "Desviación de potencia (%.1f%%) excede umbral de %.0f%%. Real: %.2f MW, Predicho: %.2f MW"
POWER_SWING_ALERT_TEMPLATE = "Potencia inestable: varía un %.1f%%"


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that assigns the label ``name`` and a ``score`` (<= 1) to windows matching ``fires``.

    Firing with a null or NaN score counts as a rule failure for that window.
    """

    name: str
    fires: Column
    score: Column
    message: Column | None = None


def thermal_rule(
    threshold: float | str = DEFAULT_THRESHOLDS["thermal_anomaly"],
) -> Rule:
    """Flag windows whose mean module temperature exceeds the threshold."""
    threshold_sql = double_or_column(threshold)
    return Rule(
        "thermal_anomaly",
        fires=F.expr(f"avg_module_temp_c > {threshold_sql}"),
        score=_cap_score(
            f"try_divide(avg_module_temp_c - {threshold_sql}, {threshold_sql})"
        ),
        message=_format_alert_message(
            THERMAL_ALERT_TEMPLATE, "bround(avg_module_temp_c, 1)", threshold_sql
        ),
    )


def irradiance_rule(
    threshold: float | str = DEFAULT_THRESHOLDS["irradiance_drop"],
) -> Rule:
    """Flag windows with positive power output but mean irradiance below the threshold."""
    threshold_sql = double_or_column(threshold)
    return Rule(
        "irradiance_drop",
        fires=F.expr(f"avg_ghi < {threshold_sql} AND avg_power_mw > 0"),
        score=_cap_score(f"1 - avg_ghi / greatest({threshold_sql}, 1)"),
        message=_format_alert_message(
            IRRADIANCE_ALERT_TEMPLATE, "bround(avg_ghi, 1)", "bround(avg_power_mw, 2)"
        ),
    )


def inverter_rule(
    threshold: float | str = DEFAULT_THRESHOLDS["inverter_failure"],
) -> Rule:
    """Flag windows whose relative deviation from a positive prediction exceeds the threshold."""
    threshold_sql = double_or_column(threshold)
    deviation_sql = relative_deviation_sql("predicted_power_mw")
    return Rule(
        "inverter_failure",
        fires=F.expr(f"{deviation_sql} > {threshold_sql}"),
        score=_cap_score(deviation_sql),
        message=_format_alert_message(
            INVERTER_ALERT_TEMPLATE,
            f"bround({deviation_sql} * 100, 1)",
            f"bround({threshold_sql} * 100)",
            "bround(avg_power_mw, 2)",
            "bround(predicted_power_mw, 2)",
        ),
    )


def power_swing_rule(threshold: float | str) -> Rule:
    """Flag windows whose power range, as a fraction of peak power, exceeds the threshold."""
    swing_sql = (
        "if(max_power_mw > 0, (max_power_mw - min_power_mw) / max_power_mw, NULL)"
    )
    return Rule(
        "power_deviation",
        fires=F.expr(f"{swing_sql} > {double_or_column(threshold)}"),
        score=_cap_score(swing_sql),
        message=_format_alert_message(
            POWER_SWING_ALERT_TEMPLATE, f"bround({swing_sql} * 100, 1)"
        ),
    )


RULE_BUILDERS: Mapping[str, Callable[[float | str], Rule]] = {
    "thermal_anomaly": thermal_rule,
    "irradiance_drop": irradiance_rule,
    "inverter_failure": inverter_rule,
    "power_deviation": power_swing_rule,
}


def build_rules(
    thresholds: Mapping[str, float | str] = DEFAULT_THRESHOLDS,
) -> list[Rule]:
    """Build rules from a mapping of rule name to threshold, preserving its order."""
    return [RULE_BUILDERS[name](threshold) for name, threshold in thresholds.items()]


def relative_deviation_sql(expected: str) -> str:
    """Build SQL for mean power's relative deviation from a positive ``expected``, else null."""
    return f"if({expected} > 0, abs(avg_power_mw - {expected}) / {expected}, NULL)"


def _cap_score(score_sql: str) -> Column:
    """Cap a score at 1. Unlike ``least``, preserve null and NaN so detection can flag them."""
    return F.expr(f"if({score_sql} > 1 AND NOT isnan({score_sql}), 1D, {score_sql})")


def _format_alert_message(template: str, *value_exprs: str) -> Column:
    return F.format_string(template, *map(F.expr, value_exprs))
