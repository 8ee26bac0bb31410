WITH grouped AS (
    SELECT struct_pack(plant_id, frame_start) AS key, * FROM ${_framed_readings}
    WHERE publish_ts < frame_start + INTERVAL 20 MINUTE
), windows AS ${_metrics}
SELECT plant_id, frame_start, avg_ghi, avg_power_mw, avg_module_temp_c, reading_count,
    predicted_power_mw, anomaly_type, anomaly_score
FROM ${_scored}
WHERE anomaly_type <> 'none'
