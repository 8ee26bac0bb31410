SELECT DISTINCT * EXCLUDE (predicted_power_mw, anomaly_type, anomaly_score) FROM telemetry_validated
