WITH samples AS (
    SELECT job_id, sampled_at, max(messages_total) AS total
    FROM job_progress
    WHERE messages_total IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, total - lag(total) OVER job AS increase,
        epoch(sampled_at - lag(sampled_at) OVER job) AS length_s
    FROM samples
    WINDOW job AS (PARTITION BY job_id ORDER BY sampled_at)
)
SELECT job_id, date_trunc('hour', sampled_at) AS hour_start,
    sum(CASE WHEN increase < 0 THEN total ELSE increase END)::BIGINT AS message_count,
    count(*) FILTER (increase < 0) AS restart_count,
    message_count / sum(length_s) AS messages_per_second
FROM steps
WHERE increase IS NOT NULL
GROUP BY 1, 2
