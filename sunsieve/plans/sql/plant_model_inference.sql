WITH windows AS (
    SELECT *, power_factor IS NULL OR temp_coefficient IS NULL AS failed
    FROM ${_stored_windows} LEFT JOIN plants USING (plant_id)
), rule_inputs AS (
    SELECT * REPLACE (greatest(
        avg_ghi * power_factor * (1 - greatest(avg_module_temp_c - 25, 0) * temp_coefficient), 0)
        AS predicted_power_mw)
    FROM ${_default_inputs}
)
SELECT event_id, plant_id, failed,
    CASE WHEN NOT failed THEN predicted_power_mw END AS predicted_power_mw,
    CASE WHEN NOT failed THEN anomaly_type END AS anomaly_type,
    CASE WHEN NOT failed THEN anomaly_score END AS anomaly_score
FROM ${_rule_scores}
