WITH grouped AS (SELECT struct_pack(plant_id, frame_start) AS key, * FROM ${_framed_readings})
FROM ${_metrics}
