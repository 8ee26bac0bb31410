-- For windows(...): the default prediction and thresholds.
SELECT *,
    greatest(avg_ghi * 0.005e0 * (1 - greatest(avg_module_temp_c - 25, 0) * 0.004e0), 0)
        AS predicted_power_mw,
    85e0 AS thermal_threshold, 50e0 AS irradiance_threshold, 0.25e0 AS inverter_threshold
FROM windows
