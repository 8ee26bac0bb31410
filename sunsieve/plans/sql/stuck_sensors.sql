WITH states AS (
    SELECT plant_id, sensor_id, event_ts,
        min(struct_pack(lmd_ghi, power_mw, module_temp_c, ambient_temp_c)) AS state
    FROM sensor_readings
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id, sensor_id ORDER BY event_ts)
        - row_number() OVER (PARTITION BY plant_id, sensor_id, state ORDER BY event_ts) AS run
    FROM states
)
SELECT plant_id, sensor_id, min(event_ts) AS stuck_from, max(event_ts) AS stuck_until,
    count(*) AS sample_count, state.module_temp_c
FROM numbered
GROUP BY plant_id, sensor_id, state, run
HAVING count(*) >= 6
