WITH grouped AS (SELECT struct_pack(plant_id, slot_start) AS key, * FROM ${_slotted_readings})
FROM ${_metrics}
