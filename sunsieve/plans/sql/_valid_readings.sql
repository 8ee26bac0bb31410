-- For texts(id, text): the reading in each valid one.
SELECT id,
    max(stripped) FILTER (key = 'event_id') AS event_id,
    max(stripped) FILTER (key = 'plant_id') AS plant_id,
    max(stripped) FILTER (key = 'sensor_id') AS sensor_id,
    max(stripped) FILTER (key = 'sensor_type') AS sensor_type,
    max(instant) FILTER (key = 'timestamp') AS event_ts,
    max(number) FILTER (key = 'lmd_ghi') AS lmd_ghi,
    max(number) FILTER (key = 'power_mw') AS power_mw,
    max(number) FILTER (key = 'module_temp_c') AS module_temp_c,
    max(number) FILTER (key = 'ambient_temp_c') AS ambient_temp_c,
    max(number) FILTER (key = 'dc_voltage') AS dc_voltage,
    max(number) FILTER (key = 'dc_current') AS dc_current,
    max(number) FILTER (key = 'wind_speed_ms') AS wind_speed_ms,
    max(number) FILTER (key = 'humidity_pct') AS humidity_pct
FROM ${_checked_fields}
GROUP BY id
HAVING count(reason) = 0
