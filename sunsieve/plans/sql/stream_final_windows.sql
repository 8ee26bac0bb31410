WITH grouped AS (
    SELECT struct_pack(plant_id, slot_start) AS key, * FROM ${_slotted_readings}
    WHERE publish_ts < slot_start + INTERVAL 20 MINUTE
), late AS (
    SELECT plant_id, slot_start,
        count(*) FILTER (publish_ts >= slot_start + INTERVAL 15 MINUTE) AS late_count
    FROM grouped
    GROUP BY ALL
)
FROM ${_metrics} JOIN late USING (plant_id, slot_start)
