SELECT *, epoch(back_at - last_heard) AS silent_seconds
FROM (
    SELECT plant_id, sensor_id, publish_ts AS last_heard,
        lead(publish_ts) OVER (PARTITION BY plant_id, sensor_id ORDER BY publish_ts) AS back_at
    FROM sensor_readings
)
WHERE epoch(coalesce(back_at, TIMESTAMPTZ '2025-06-14 00:00:00+00') - last_heard) > 3600
