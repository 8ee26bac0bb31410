WITH windows AS ${window_metrics}
SELECT later.plant_id, later.slot_start,
    later.avg_ghi / nullif(earlier.avg_ghi, 0) AS ghi_ratio,
    later.avg_power_mw / earlier.avg_power_mw AS power_ratio,
    CASE WHEN power_ratio >= 0.7e0 THEN 'sensor' ELSE 'sky' END AS cause
FROM windows later JOIN windows earlier
    ON earlier.plant_id = later.plant_id
    AND earlier.slot_start = later.slot_start - INTERVAL 15 MINUTE
WHERE earlier.avg_ghi >= 50 AND earlier.avg_power_mw > 0 AND ghi_ratio < 0.5
