WITH grid AS ${history_grid_load},
measured AS (
    SELECT station_id, grid_time AS moment, local_power_output AS power
    FROM grid
    WHERE local_power_output IS NOT NULL
), regular AS (
    SELECT station_id,
        unnest(generate_series(min(grid_time), max(grid_time), INTERVAL 15 MINUTE)) AS grid_time
    FROM grid
    GROUP BY station_id
)
SELECT regular.station_id, grid_time,
    CASE WHEN a.moment = grid_time THEN a.power
         WHEN epoch(b.moment - a.moment) <= 7200 THEN a.power
             + (b.power - a.power) * epoch(grid_time - a.moment) / epoch(b.moment - a.moment)
    END AS power_mw,
    CASE WHEN a.moment = grid_time THEN 'measured'
         WHEN power_mw IS NULL THEN 'missing'
         ELSE 'filled' END AS origin
FROM regular
    ASOF LEFT JOIN measured a ON a.station_id = regular.station_id AND grid_time >= a.moment
    ASOF LEFT JOIN measured b ON b.station_id = regular.station_id AND grid_time <= b.moment
