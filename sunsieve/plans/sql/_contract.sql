-- The message contract. Bounds are those of a number's value or of a text's length.
SELECT * FROM (VALUES
    ('event_id', 'text', 1, NULL, true),
    ('plant_id', 'text', 1, 50, true),
    ('sensor_id', 'text', 1, 100, true),
    ('sensor_type', 'text', NULL, NULL, true),
    ('timestamp', 'text', NULL, NULL, true),
    ('lmd_ghi', 'number', 0, 1500, true),
    ('power_mw', 'number', 0, 100, true),
    ('module_temp_c', 'number', -40, 120, true),
    ('ambient_temp_c', 'number', -50, 65, true),
    ('dc_voltage', 'number', 0, 1500, true),
    ('dc_current', 'number', 0, 100, true),
    ('wind_speed_ms', 'number', 0, 100, false),
    ('humidity_pct', 'number', 0, 100, false)
) contract(key, wanted, low, high, required)
