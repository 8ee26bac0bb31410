WITH fresh AS ${_scored_archive},
stored AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, window_start) AS slot_start FROM telemetry_validated
)
SELECT plant_id, slot_start, origin,
    window_start, window_end, avg_ghi, avg_power_mw, max_power_mw, min_power_mw,
    avg_module_temp_c, reading_count, predicted_power_mw, anomaly_type, anomaly_score
FROM (
    SELECT *, 'backfill' AS origin FROM fresh
    UNION ALL BY NAME
    SELECT *, 'stored' AS origin FROM stored ANTI JOIN fresh USING (plant_id, slot_start)
)
