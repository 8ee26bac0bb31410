SELECT station_id, avg(local_power_output) FILTER (isfinite(local_power_output)) AS avg_power
FROM station_history
WHERE date_time
    BETWEEN TIMESTAMPTZ '2025-03-04 00:00:00+00' AND TIMESTAMPTZ '2025-03-13 00:00:00+00'
GROUP BY ALL
ORDER BY station_id
