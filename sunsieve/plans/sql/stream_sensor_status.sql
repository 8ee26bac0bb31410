SELECT plant_id, sensor_id, event_id, event_ts, publish_ts, lmd_ghi, power_mw, module_temp_c,
    min(event_ts) OVER sensor AS first_event_ts, count(*) OVER sensor AS reading_count
FROM sensor_readings
WINDOW sensor AS (PARTITION BY plant_id, sensor_id)
QUALIFY 1 = row_number() OVER (
    sensor ORDER BY (event_ts, publish_ts, event_id, lmd_ghi, power_mw, module_temp_c) DESC)
