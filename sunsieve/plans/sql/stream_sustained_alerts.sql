-- Walks each plant's windows one by one. streak counts up over anomalous and down over normal ones.
WITH RECURSIVE windows AS ${stream_final_windows},
numbered AS MATERIALIZED (
    SELECT plant_id, slot_start + INTERVAL 15 MINUTE AS slot_end, anomaly_type, anomaly_score,
        row_number() OVER (PARTITION BY plant_id ORDER BY slot_start) AS position
    FROM ${_scored}
), walk(plant_id, position, streak, opened_at) AS (
    SELECT DISTINCT plant_id, 0::BIGINT, 0, NULL::TIMESTAMPTZ FROM numbered
    UNION ALL
    SELECT walk.plant_id, next.position,
        CASE WHEN anomaly_type = 'none' THEN least(streak, 0) - 1 ELSE greatest(streak, 0) + 1
        END AS new_streak,
        coalesce(
            CASE WHEN streak <> -2 THEN opened_at END, CASE WHEN new_streak = 3 THEN slot_end END)
    FROM walk JOIN numbered next
        ON next.plant_id = walk.plant_id AND next.position = walk.position + 1
)
SELECT plant_id, opened_at, max(slot_end) FILTER (streak = -2) AS closed_at,
    arg_min(anomaly_type, slot_end) AS anomaly_type, max(anomaly_score) AS peak_score
FROM walk JOIN numbered USING (plant_id, position)
WHERE opened_at IS NOT NULL
GROUP BY ALL
