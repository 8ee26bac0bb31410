SELECT date_trunc('hour', ingestion_timestamp) AS hour_start, count(*) AS pane_count,
    count(DISTINCT (plant_id, time_bucket(INTERVAL 15 MINUTE, window_start))) AS window_count,
    pane_count / window_count AS panes_per_window,
    avg(latency) AS avg_latency_s, max(latency) AS max_latency_s,
    count(*) FILTER (latency > 300) AS slow_count
FROM (SELECT *, epoch(ingestion_timestamp - window_end) AS latency FROM ${_stored_windows})
GROUP BY hour_start
