SELECT model_version, floor(epoch(slot_start - issued_at) / 3600)::INTEGER AS lead_hours,
    count(*) AS pair_count,
    avg(abs(forecast_power_mw - avg_power_mw)) AS mae_mw,
    sqrt(avg((forecast_power_mw - avg_power_mw) ** 2)) AS rmse_mw,
    avg(forecast_power_mw - avg_power_mw) AS bias_mw
FROM (SELECT DISTINCT * FROM power_forecasts) JOIN ${window_metrics} USING (plant_id, slot_start)
WHERE isfinite(forecast_power_mw) AND issued_at <= slot_start
GROUP BY ALL
