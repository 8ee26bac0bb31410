SELECT report_id, report.plant_id, fault_type,
    count(slot_start) AS window_count,
    count(*) FILTER (anomaly_type <> 'none') AS flagged_count,
    count(*) FILTER (anomaly_type = fault_type) AS matching_count,
    min(slot_start + INTERVAL 15 MINUTE) FILTER (anomaly_type = fault_type) AS detected_at,
    epoch(detected_at - started_at) / 60 AS delay_minutes
FROM fault_reports report LEFT JOIN ${_scored_archive} scored
    ON scored.plant_id = report.plant_id
    AND midpoint >= started_at AND midpoint < coalesce(ended_at, 'infinity')
GROUP BY report_id, report.plant_id, fault_type, started_at
