SELECT plant_id, sensor_id, CASE WHEN offset_s > 0 THEN 'ahead' ELSE 'behind' END AS direction,
    count(*) AS reading_count, arg_max(offset_s, abs(offset_s)) AS worst_offset_s,
    min(publish_ts) AS first_published, max(publish_ts) AS last_published
FROM (SELECT *, epoch(event_ts - publish_ts) AS offset_s FROM sensor_readings)
WHERE offset_s NOT BETWEEN -86400 AND 60
GROUP BY ALL
