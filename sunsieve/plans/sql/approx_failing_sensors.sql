WITH texts AS (SELECT DISTINCT event_id AS id, original_payload AS text FROM dead_letter_queue),
sensors AS (
    SELECT id, max(value) FILTER (key = 'plant_id') AS plant_id,
        max(value) FILTER (key = 'sensor_id') AS sensor_id
    FROM ${_members}
    WHERE type = 'string' AND key IN ('plant_id', 'sensor_id')
    GROUP BY id
    HAVING count(*) = 2
)
SELECT plant_id, sensor_id, count(*) AS failure_estimate,
    (sum(count(*)) OVER ())::BIGINT AS traceable_count
FROM dead_letter_queue JOIN sensors ON id = event_id
GROUP BY plant_id, sensor_id
QUALIFY failure_estimate * 100 >= traceable_count
