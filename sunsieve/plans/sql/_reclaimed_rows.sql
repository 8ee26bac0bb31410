-- Each day's rows before and after the upkeep of the two stored tables.
SELECT table_name, partition_date, expired, rows_before, if(expired, 0, ids) AS rows_after
FROM ${expire_partitions} JOIN (
    SELECT 'telemetry_validated', window_start::DATE, count(DISTINCT event_id)
    FROM telemetry_validated GROUP BY 2
    UNION ALL
    SELECT 'dead_letter_queue', failure_timestamp::DATE, count(DISTINCT event_id)
    FROM dead_letter_queue GROUP BY 2
) stored(table_name, partition_date, ids) USING (table_name, partition_date)
