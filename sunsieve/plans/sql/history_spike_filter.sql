WITH measured AS (
    SELECT station_id, grid_time, local_power_output AS power_mw,
        median(power_mw) OVER nearby AS middle, mad(power_mw) OVER nearby AS spread
    FROM ${history_grid_load}
    WHERE local_power_output IS NOT NULL
    WINDOW nearby AS (
        PARTITION BY station_id ORDER BY grid_time
        RANGE BETWEEN INTERVAL 45 MINUTE PRECEDING AND INTERVAL 45 MINUTE FOLLOWING)
)
SELECT station_id, grid_time, power_mw,
    abs(power_mw - middle) > 3 * 1.4826e0 * spread + 0.000001e0 AS is_spike,
    CASE WHEN is_spike THEN middle ELSE power_mw END AS filtered_power_mw
FROM measured
