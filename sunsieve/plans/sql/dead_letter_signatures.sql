SELECT failed_step,
    trim(regexp_replace(regexp_replace(
        translate(error_message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS signature,
    count(*) AS error_count, count(DISTINCT original_payload) AS payload_count,
    min(failure_timestamp) AS first_error, max(failure_timestamp) AS last_error,
    count(*) / sum(count(*)) OVER (PARTITION BY failed_step) AS step_share
FROM (SELECT DISTINCT * FROM dead_letter_queue)
GROUP BY failed_step, signature
