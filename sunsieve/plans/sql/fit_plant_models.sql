WITH usable AS (
    SELECT plant_id, lmd_ghi AS ghi, power_mw AS power, greatest(module_temp_c - 25, 0) AS heat
    FROM sensor_readings reading
    WHERE lmd_ghi >= 50 AND NOT EXISTS (
        FROM fault_reports report
        WHERE report.plant_id = reading.plant_id
            AND event_ts >= started_at AND event_ts < coalesce(ended_at, 'infinity'))
), centred AS (
    -- The model is a line of power / ghi over heat, with ghi squared as the weight.
    SELECT *, sum(ghi * ghi * heat) OVER plant / sum(ghi * ghi) OVER plant AS mean_heat,
        sum(ghi * power) OVER plant / sum(ghi * ghi) OVER plant AS mean_yield
    FROM usable
    WINDOW plant AS (PARTITION BY plant_id)
), fits AS (
    SELECT plant_id,
        CASE WHEN max(heat) - min(heat) < 1 THEN 0
        ELSE -sum(ghi * power * (heat - mean_heat)) / sum((ghi * (heat - mean_heat)) ** 2)
        END AS heat_loss,
        max(mean_yield) + heat_loss * max(mean_heat) AS fitted_factor
    FROM centred
    GROUP BY plant_id
)
SELECT plant_id, count(*) AS reading_count, fitted_factor, heat_loss,
    sqrt(avg((power - ghi * (fitted_factor - heat_loss * heat)) ** 2)) AS rmse_mw
FROM usable JOIN fits USING (plant_id)
GROUP BY ALL
HAVING count(*) >= 10
