-- What the live job stores, apart from row ids and write times.
WITH slotted AS ${_slotted_messages}, windows AS ${_panes}
SELECT plant_id, slot_start, pane_index,
    window_start, window_end, avg_ghi, avg_power_mw, max_power_mw, min_power_mw,
    avg_module_temp_c, reading_count, predicted_power_mw, anomaly_type, anomaly_score
FROM ${_scored}
