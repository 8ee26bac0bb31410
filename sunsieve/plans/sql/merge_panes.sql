SELECT plant_id, time_bucket(INTERVAL 15 MINUTE, window_start) AS slot_start,
    count(*) AS pane_count, min(window_start) AS window_start, max(window_end) AS window_end,
    sum(avg_ghi * reading_count) / sum(reading_count) AS avg_ghi,
    sum(avg_power_mw * reading_count) / sum(reading_count) AS avg_power_mw,
    max(max_power_mw) AS max_power_mw, min(min_power_mw) AS min_power_mw,
    sum(avg_module_temp_c * reading_count) / sum(reading_count) AS avg_module_temp_c,
    sum(reading_count)::BIGINT AS reading_count
FROM (SELECT DISTINCT * FROM telemetry_validated)
GROUP BY 1, 2
