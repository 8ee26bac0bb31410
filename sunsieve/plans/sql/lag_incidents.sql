WITH samples AS (
    SELECT job_id, sampled_at, max(coalesce(epoch(sampled_at - oldest_pending_ts), 0)) AS lag
    FROM job_progress
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (lag <= 300) OVER job AS calm_so_far,
        lead(sampled_at) OVER job AS next_at
    FROM samples
    WINDOW job AS (PARTITION BY job_id ORDER BY sampled_at)
)
SELECT job_id, min(sampled_at) AS started_at, last(next_at ORDER BY sampled_at) AS resolved_at,
    count(*) AS sample_count, max(lag) AS peak_lag_s
FROM numbered
WHERE lag > 300
GROUP BY job_id, calm_so_far
