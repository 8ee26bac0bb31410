SELECT job_id, sampled_at, alert_type, max(observed) AS observed
FROM (
    SELECT job_id, sampled_at,
        unnest(['system_lag', 'watermark_lag', 'backlog']) AS alert_type,
        unnest([300, 600, 10000]) AS alert_level,
        unnest([
            epoch(sampled_at - oldest_pending_ts),
            epoch(sampled_at - watermark_ts),
            backlog_messages
        ]) AS observed
    FROM job_progress
)
WHERE observed > alert_level
GROUP BY ALL
