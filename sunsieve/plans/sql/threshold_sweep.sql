WITH trials(rule_name, threshold) AS (
    SELECT 'thermal_anomaly', unnest(range(60, 101, 5))::DOUBLE
    UNION ALL SELECT 'irradiance_drop', unnest(range(10, 101, 10))
    UNION ALL SELECT 'inverter_failure', unnest(range(5, 51, 5)) / 100
), judged AS (
    SELECT rule_name, threshold,
        CASE rule_name WHEN 'thermal_anomaly' THEN avg_module_temp_c > threshold
                       WHEN 'irradiance_drop' THEN avg_ghi < threshold AND avg_power_mw > 0
                       ELSE deviation > threshold END AS fired,
        EXISTS (
            FROM fault_reports report
            WHERE report.plant_id = scored.plant_id AND fault_type = rule_name
                AND midpoint >= started_at AND midpoint < coalesce(ended_at, 'infinity')) AS faulty
    FROM trials LEFT JOIN ${_scored_archive} scored ON true
)
SELECT rule_name, threshold::DECIMAL(5, 2) AS threshold,
    count(*) FILTER (fired) AS fired_count, count(*) FILTER (faulty) AS faulty_count,
    count(*) FILTER (fired AND faulty) AS hit_count,
    hit_count / nullif(fired_count, 0) AS precision_rate,
    hit_count / nullif(faulty_count, 0) AS recall_rate
FROM judged
GROUP BY 1, 2
