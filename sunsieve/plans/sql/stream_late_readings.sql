SELECT *, epoch_us(publish_ts - (slot_start + INTERVAL 15 MINUTE)) / 1e6 AS late_seconds
FROM ${_slotted_messages}
WHERE publish_ts >= slot_start + INTERVAL 20 MINUTE
