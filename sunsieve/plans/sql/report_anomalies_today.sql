SELECT anomaly_type, count(*) AS total, avg(anomaly_score) AS avg_score
FROM telemetry_validated
WHERE window_start >= TIMESTAMPTZ '2025-06-15 00:00:00+00' AND anomaly_type <> 'none'
GROUP BY ALL
ORDER BY total DESC
