WITH records AS (
    SELECT DISTINCT station_id, date_time,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (station_id, date_time)))
        THEN COLUMNS(* EXCLUDE (station_id, date_time)) END
    FROM station_history
), means AS (
    SELECT station_id,
        time_bucket(INTERVAL 15 MINUTE, date_time + INTERVAL 450 SECOND) AS grid_time,
        count(*) AS record_count, avg(COLUMNS(* EXCLUDE (station_id, date_time)))
    FROM records
    GROUP BY 1, 2
)
SELECT * REPLACE (
    CASE WHEN lmd_ghi <= 0 THEN 0 ELSE lmd_ghi END AS lmd_ghi,
    CASE WHEN lmd_ghi <= 0 THEN 0 ELSE local_power_output END AS local_power_output)
FROM means
