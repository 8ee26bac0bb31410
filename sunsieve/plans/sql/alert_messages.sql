WITH windows AS ${_stored_windows}
SELECT event_id, rule_name, plant_id, score, is_strongest, message FROM ${_alerts}
