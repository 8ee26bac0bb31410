-- For slotted(...) readings: the metrics of each pane, found one opening after the other.
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT *, slot_start + INTERVAL 15 MINUTE AS slot_end,
        CASE WHEN publish_ts < slot_end THEN least(publish_ts + INTERVAL 1 MINUTE, slot_end)
        ELSE publish_ts + INTERVAL 1 MINUTE END AS would_close
    FROM slotted
    WHERE publish_ts < slot_start + INTERVAL 20 MINUTE
), panes AS (
    SELECT plant_id, slot_start, 0 AS pane_index,
        min(publish_ts) AS opens, min(would_close) AS closes
    FROM kept
    GROUP BY plant_id, slot_start
    UNION ALL
    SELECT plant_id, slot_start, pane_index + 1, min(publish_ts), min(would_close)
    FROM panes JOIN kept USING (plant_id, slot_start)
    WHERE publish_ts >= closes
    GROUP BY plant_id, slot_start, pane_index
), grouped AS (
    SELECT kept.*, struct_pack(plant_id, slot_start, pane_index, timing := CASE
        WHEN opens >= slot_end THEN 'late'
        WHEN opens >= slot_end - INTERVAL 1 MINUTE THEN 'on_time'
        ELSE 'early' END) AS key
    FROM kept JOIN panes USING (plant_id, slot_start)
    WHERE publish_ts >= opens AND publish_ts < closes
)
FROM ${_metrics}
