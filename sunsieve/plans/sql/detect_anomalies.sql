WITH windows AS ${_stored_windows}
SELECT event_id, plant_id, window_start, predicted_power_mw, anomaly_type, anomaly_score
FROM ${_scored}
