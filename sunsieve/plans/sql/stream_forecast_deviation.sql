WITH newest AS (
    FROM power_forecasts
    WHERE isfinite(forecast_power_mw) AND issued_at < slot_start + INTERVAL 15 MINUTE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY plant_id, slot_start ORDER BY issued_at DESC, forecast_id DESC)
)
SELECT plant_id, slot_start, avg_power_mw, forecast_id, forecast_power_mw,
    CASE WHEN forecast_power_mw > 0
    THEN abs(avg_power_mw - forecast_power_mw) / forecast_power_mw END AS deviation,
    coalesce(deviation > 0.25, false) AS inverter_failure
FROM ${stream_final_windows} LEFT JOIN newest USING (plant_id, slot_start)
