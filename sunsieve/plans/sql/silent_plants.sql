SELECT plant_id, bool_or(plants.plant_id IS NOT NULL) AS registered, grid_region,
    max(window_start) AS last_window,
    floor(epoch(TIMESTAMPTZ '2025-06-15 18:00:00+00' - last_window) / 60)::BIGINT AS silent_minutes
FROM plants FULL JOIN telemetry_validated USING (plant_id)
GROUP BY plant_id, grid_region
HAVING last_window IS NULL OR last_window < TIMESTAMPTZ '2025-06-15 17:00:00+00'
