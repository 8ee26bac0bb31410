SELECT failed_step, count(*) AS errors,
    min(failure_timestamp) AS first_error, max(failure_timestamp) AS last_error,
    list_sort(list(error_message ORDER BY failure_timestamp DESC, error_message)[:3])
        AS sample_errors
FROM dead_letter_queue
WHERE failure_timestamp >= TIMESTAMPTZ '2025-06-15 17:00:00+00'
GROUP BY ALL
ORDER BY errors DESC
