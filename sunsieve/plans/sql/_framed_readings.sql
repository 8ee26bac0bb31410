-- Each reading once for each of its three sliding frames.
SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS frame_start
FROM sensor_readings
