WITH anomalous AS (
    SELECT DISTINCT plant_id, time_bucket(INTERVAL 15 MINUTE, window_start) AS slot_start,
        true AS is_anomalous
    FROM telemetry_validated
    WHERE anomaly_type <> 'none'
), scoped AS (
    SELECT *, coalesce(grid_region, 'unknown') AS region,
        unnest([('plant', region, plant_id), ('region', region, 'ALL'), ('fleet', 'ALL', 'ALL')])
            AS place
    FROM ${merge_panes}
        LEFT JOIN anomalous USING (plant_id, slot_start)
        LEFT JOIN plants USING (plant_id)
)
SELECT slot_start::DATE AS window_date, place[1] AS scope, place[2] AS grid_region,
    place[3] AS plant_id, count(DISTINCT scoped.plant_id) AS plant_count, count(*) AS slot_count,
    count(is_anomalous) AS anomalous_count, sum(avg_power_mw * 0.25) AS energy_mwh
FROM scoped
GROUP BY 1, 2, 3, 4
