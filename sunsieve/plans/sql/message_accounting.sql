WITH slots AS (
    SELECT DISTINCT message_id,
        publish_ts - time_bucket(INTERVAL 15 MINUTE, event_ts) AS after_start
    FROM ${parse_readings}
)
SELECT date_trunc('hour', publish_ts) AS hour_start,
    count(*) AS received,
    count(*) - count(DISTINCT message_id) AS redelivered,
    count(*) FILTER (after_start IS NULL) AS rejected,
    count(*) FILTER (epoch(after_start) < 900) AS on_time,
    count(*) FILTER (epoch(after_start) >= 900 AND epoch(after_start) < 1200) AS late,
    count(*) FILTER (epoch(after_start) >= 1200) AS too_late
FROM raw_messages LEFT JOIN slots USING (message_id)
GROUP BY ALL
