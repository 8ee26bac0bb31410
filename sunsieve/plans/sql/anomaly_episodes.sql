WITH numbered AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, window_start) AS slot,
        epoch(slot) / 900 - dense_rank() OVER (PARTITION BY plant_id, anomaly_type ORDER BY slot)
            AS episode
    FROM telemetry_validated
    WHERE anomaly_type <> 'none'
)
SELECT plant_id, anomaly_type, min(slot) AS episode_start,
    max(slot) + INTERVAL 15 MINUTE AS episode_end, count(DISTINCT slot) AS slot_count,
    max(anomaly_score) AS peak_score,
    first(window_start ORDER BY anomaly_score DESC, window_start) AS peak_at
FROM numbered
GROUP BY plant_id, anomaly_type, episode
