WITH texts AS (
    SELECT DISTINCT event_id AS id,
        CASE WHEN failed_step = 'ParseSensorReadingDoFn' THEN original_payload END AS text
    FROM dead_letter_queue
)
SELECT id AS dead_letter_id,
    CASE WHEN text IS NULL THEN 'skipped' WHEN event_id IS NULL THEN 'rejected' ELSE 'recovered'
    END AS outcome,
    valid.* EXCLUDE (id)
FROM texts LEFT JOIN ${_valid_readings} valid USING (id)
