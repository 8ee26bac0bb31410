FROM sensor_readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY publish_ts, plant_id, sensor_id, sensor_type, event_ts, lmd_ghi, power_mw,
        module_temp_c, ambient_temp_c, dc_voltage, dc_current,
        wind_speed_ms NULLS FIRST, humidity_pct NULLS FIRST)
