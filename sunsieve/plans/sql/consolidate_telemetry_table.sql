SELECT window_start::DATE AS window_date, anomaly_type,
    count(*) AS row_count, count(DISTINCT plant_id) AS plant_count,
    count(*) - count(predicted_power_mw) AS unpredicted_count,
    sum(reading_count)::BIGINT AS reading_count,
    min(window_start) AS first_window, max(window_start) AS last_window
FROM (SELECT DISTINCT * FROM telemetry_validated)
GROUP BY ALL
