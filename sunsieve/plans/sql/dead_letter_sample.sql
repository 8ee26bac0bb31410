SELECT event_id, failure_timestamp::DATE AS failure_date, failed_step, original_payload,
    error_message, count(*) OVER stratum AS stratum_size
FROM (SELECT DISTINCT * FROM dead_letter_queue)
WINDOW stratum AS (PARTITION BY failure_date, failed_step)
QUALIFY row_number() OVER (stratum ORDER BY sha256(event_id)) <= 5
