SELECT event_id, count(*) AS row_count,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (publish_ts)))) AS version_count,
    min(publish_ts) AS first_published, max(publish_ts) AS last_published,
    CASE WHEN version_count > 1 THEN 'conflict'
         WHEN first_published <> last_published THEN 'resent'
         ELSE 'redelivered' END AS kind
FROM sensor_readings
GROUP BY event_id
HAVING count(*) > 1
