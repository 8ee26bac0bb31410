WITH expected AS (
    SELECT plant_id, unnest(range(
        TIMESTAMPTZ '2025-06-12 00:00:00+00', TIMESTAMPTZ '2025-06-14 00:00:00+00',
        INTERVAL 15 MINUTE)) AS slot_start
    FROM plants
), marked AS (
    SELECT plant_id, slot_start::DATE AS report_date, filled,
        count(filled) OVER (PARTITION BY plant_id ORDER BY slot_start) AS filled_so_far
    FROM expected
        LEFT JOIN (SELECT DISTINCT plant_id, slot_start, true AS filled FROM ${_slotted_readings})
        USING (plant_id, slot_start)
), runs AS (
    SELECT plant_id, report_date, count(filled) AS filled, count(*) - count(filled) AS gap
    FROM marked
    GROUP BY plant_id, report_date, filled_so_far
)
SELECT plant_id, report_date, sum(filled)::INTEGER AS filled_slots,
    sum(filled) / 96 AS completeness, max(gap)::INTEGER AS longest_gap_slots
FROM runs
GROUP BY ALL
