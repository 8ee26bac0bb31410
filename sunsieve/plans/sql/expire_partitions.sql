SELECT table_name, partition_date, partition_date < oldest_kept AS expired,
    count(*) AS rows_before, count(*) FILTER (partition_date >= oldest_kept) AS rows_after
FROM (
    SELECT 'telemetry_validated', window_start::DATE, DATE '2025-03-17' FROM telemetry_validated
    UNION ALL
    SELECT 'dead_letter_queue', failure_timestamp::DATE, DATE '2025-05-16' FROM dead_letter_queue
) stored(table_name, partition_date, oldest_kept)
GROUP BY ALL
