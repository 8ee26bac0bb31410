SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) AS slot_start FROM ${parse_readings}
