WITH windows AS ${stream_final_windows},
rule_inputs AS (
    SELECT * REPLACE (
        coalesce((
            SELECT max({since: valid_from, id: setting_id, value: [threshold]}).value
            FROM rule_settings setting
            WHERE setting.plant_id = input.plant_id AND valid_from <= slot_start
                AND rule_name = 'thermal_anomaly'), [thermal_threshold])[1] AS thermal_threshold,
        coalesce((
            SELECT max({since: valid_from, id: setting_id, value: [threshold]}).value
            FROM rule_settings setting
            WHERE setting.plant_id = input.plant_id AND valid_from <= slot_start
                AND rule_name = 'irradiance_drop'), [irradiance_threshold])[1]
            AS irradiance_threshold,
        coalesce((
            SELECT max({since: valid_from, id: setting_id, value: [threshold]}).value
            FROM rule_settings setting
            WHERE setting.plant_id = input.plant_id AND valid_from <= slot_start
                AND rule_name = 'inverter_failure'), [inverter_threshold])[1] AS inverter_threshold)
    FROM ${_default_inputs} input
)
SELECT plant_id, slot_start, thermal_threshold, irradiance_threshold, inverter_threshold,
    coalesce(thermal_threshold = 0 AND avg_module_temp_c > 0, false) AS failed,
    CASE WHEN NOT failed THEN anomaly_type END AS anomaly_type,
    CASE WHEN NOT failed THEN anomaly_score END AS anomaly_score
FROM ${_rule_scores}
