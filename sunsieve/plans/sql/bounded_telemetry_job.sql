WITH grouped AS (SELECT struct_pack(plant_id, slot_start) AS key, * FROM ${_slotted_messages}),
windows AS ${_metrics}
SELECT plant_id, slot_start,
    window_start, window_end, avg_ghi, avg_power_mw, max_power_mw, min_power_mw,
    avg_module_temp_c, reading_count, predicted_power_mw, anomaly_type, anomaly_score
FROM ${_scored}
