WITH windows AS ${merge_panes},
losses AS (
    SELECT coalesce(grid_region, 'unknown') AS grid_region, plant_id,
        sum(greatest(predicted_power_mw - avg_power_mw, 0) * 0.25) AS lost_mwh,
        sum(predicted_power_mw * 0.25) AS expected_mwh
    FROM ${_default_inputs} LEFT JOIN plants USING (plant_id)
    GROUP BY ALL
)
SELECT grid_region,
    (row_number() OVER (PARTITION BY grid_region ORDER BY round(lost_mwh, 6) DESC, plant_id))::INT
        AS loss_rank,
    plant_id, lost_mwh, expected_mwh
FROM losses
WHERE lost_mwh > 0.000001
QUALIFY loss_rank <= 3
