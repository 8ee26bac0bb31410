SELECT plant_id, count(*) AS total_records, min(window_start) AS first_window,
    max(window_start) AS last_window, avg(avg_power_mw) AS avg_power
FROM telemetry_validated
WHERE window_start >= TIMESTAMPTZ '2025-06-15 17:00:00+00'
GROUP BY ALL
ORDER BY total_records DESC
