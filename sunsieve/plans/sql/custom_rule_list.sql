WITH windows AS ${_stored_windows},
rule_inputs AS (
    SELECT * REPLACE (70e0 AS thermal_threshold, 0.15e0 AS inverter_threshold)
    FROM ${_default_inputs}
), listed AS (
    SELECT event_id, (max_power_mw - min_power_mw) / nullif(max_power_mw, 0) AS swing,
        CASE WHEN swing > 0.18e0 THEN least(swing, 1) END AS unsteady,
        [inverter, unsteady, thermal, irradiance] AS scores,
        ['inverter_failure', 'power_deviation', 'thermal_anomaly', 'irradiance_drop'] AS names,
        greatest(list_max(scores), 0) AS best
    FROM ${_rule_scores}
)
SELECT event_id, list_where(names, [score IS NOT NULL FOR score IN scores]) AS fired_rules,
    CASE WHEN best > 0 THEN names[list_position(scores, best)] ELSE 'none' END AS anomaly_type,
    best AS anomaly_score
FROM listed
