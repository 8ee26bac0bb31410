SELECT plant_id,
    (SELECT min(plant_id) FROM plants WHERE lower(plants.plant_id) = lower(seen.plant_id))
        AS likely_plant_id,
    count(DISTINCT sensor_id) AS sensor_count, count(*) AS reading_count
FROM sensor_readings seen
WHERE plant_id NOT IN (SELECT plant_id FROM plants)
GROUP BY plant_id
