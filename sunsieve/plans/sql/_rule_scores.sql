-- For rule_inputs(...) with a prediction and thresholds: each rule's score and the strongest.
SELECT *,
    CASE WHEN predicted_power_mw > 0
    THEN abs(avg_power_mw - predicted_power_mw) / predicted_power_mw END AS deviation,
    CASE WHEN avg_module_temp_c > thermal_threshold
    THEN least((avg_module_temp_c - thermal_threshold) / nullif(thermal_threshold, 0), 1)
    END AS thermal,
    CASE WHEN avg_ghi < irradiance_threshold AND avg_power_mw > 0
    THEN least(1 - avg_ghi / greatest(irradiance_threshold, 1), 1) END AS irradiance,
    CASE WHEN deviation > inverter_threshold THEN least(deviation, 1) END AS inverter,
    greatest(thermal, irradiance, inverter, 0) AS anomaly_score,
    CASE anomaly_score WHEN 0 THEN 'none' WHEN thermal THEN 'thermal_anomaly'
        WHEN irradiance THEN 'irradiance_drop' ELSE 'inverter_failure' END AS anomaly_type
FROM rule_inputs
