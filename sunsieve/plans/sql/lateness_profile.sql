WITH choices AS (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 360]) AS lateness_minutes),
windows AS (
    SELECT lateness_minutes, count(publish_ts) AS readings,
        count(*) FILTER (publish_ts >= slot_start + to_minutes(15 + lateness_minutes)) AS dropped
    FROM choices LEFT JOIN ${_slotted_readings} ON true
    GROUP BY lateness_minutes, plant_id, slot_start
)
SELECT lateness_minutes, sum(dropped)::BIGINT AS dropped_readings,
    sum(dropped) / nullif(sum(readings), 0) AS dropped_share,
    count(*) FILTER (dropped > 0) AS affected_windows,
    count(*) FILTER (dropped > 0 AND dropped = readings) AS lost_windows
FROM windows
GROUP BY ALL
