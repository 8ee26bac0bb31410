SELECT plant_id, (floor(lmd_ghi / 50) * 50)::INTEGER AS ghi_from, count(*) AS reading_count,
    quantile_cont(power_mw, 0.1) AS p10_mw, quantile_cont(power_mw, 0.5) AS median_mw,
    quantile_cont(power_mw, 0.9) AS p90_mw
FROM sensor_readings
GROUP BY ALL
