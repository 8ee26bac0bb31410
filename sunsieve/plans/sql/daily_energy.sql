SELECT plant_id, (slot_start + to_minutes(coalesce(utc_offset_minutes, 0)))::DATE AS local_date,
    count(*) AS slot_count, sum(avg_power_mw * 0.25) AS energy_mwh,
    sum(avg_ghi * 0.25 / 1000) AS insolation_kwh_m2, max(max_power_mw) AS peak_power_mw,
    CASE WHEN capacity_mw > 0 AND insolation_kwh_m2 > 0
    THEN energy_mwh / (capacity_mw * insolation_kwh_m2) END AS performance_ratio
FROM ${merge_panes} LEFT JOIN plants USING (plant_id)
GROUP BY plant_id, local_date, capacity_mw
