-- The dead letters of a bounded run with data-sheet models, apart from their texts.
SELECT 'ParseSensorReadingDoFn' AS failed_step, message_id,
    NULL::VARCHAR AS plant_id, NULL::TIMESTAMPTZ AS slot_start
FROM raw_messages ANTI JOIN ${parse_readings} USING (message_id)
UNION ALL
SELECT DISTINCT 'AnomalyDetectionDoFn', NULL, plant_id, slot_start
FROM ${_slotted_messages} LEFT JOIN plants USING (plant_id)
WHERE power_factor IS NULL OR temp_coefficient IS NULL
