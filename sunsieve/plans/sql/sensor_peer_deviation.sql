WITH means AS (
    SELECT plant_id, sensor_id, slot_start, avg(module_temp_c) AS temp, avg(lmd_ghi) AS ghi
    FROM ${_slotted_readings}
    GROUP BY ALL
), compared AS (
    SELECT *, median(temp) OVER slot AS median_temp, median(ghi) OVER slot AS median_ghi
    FROM means
    WINDOW slot AS (PARTITION BY plant_id, slot_start)
    QUALIFY count(*) OVER slot >= 3
)
SELECT plant_id, sensor_id, count(*) AS slot_count,
    avg(temp) AS own_temp_c, avg(median_temp) AS peer_temp_c,
    avg(ghi) AS own_ghi, avg(median_ghi) AS peer_ghi,
    abs(own_temp_c - peer_temp_c) > 5 OR abs(own_ghi - peer_ghi) > 0.15e0 * peer_ghi AS suspect
FROM compared
GROUP BY plant_id, sensor_id
