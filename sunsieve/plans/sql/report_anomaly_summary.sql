SELECT anomaly_type, count(*) AS total, avg(anomaly_score) AS avg_score,
    max(anomaly_score) AS max_score
FROM telemetry_validated
WHERE window_start >= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND anomaly_type <> 'none'
GROUP BY ALL
ORDER BY total DESC
