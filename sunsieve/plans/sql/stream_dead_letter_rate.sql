SELECT date_trunc('minute', failure_timestamp) AS minute_start, count(*) AS error_count,
    count(*) > 100 AS alert
FROM dead_letter_queue
GROUP BY ALL
