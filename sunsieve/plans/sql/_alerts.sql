-- For windows(...): each with the score and text of every rule that fires on it.
WITH shown AS (
    -- Half to even on the shortest decimal form.
    SELECT *, [
        printf('%.' || it.places || 'f', CASE
            WHEN (it.exact * it.scale) % 2 = 0.5 THEN floor(it.exact * it.scale)
            ELSE round(it.exact * it.scale) END / it.scale)
        FOR it IN [
            {
                exact: number[1]::VARCHAR::DECIMAL(32, 18),
                places: number[2],
                scale: (10 ** number[2])::SMALLINT
            }
            FOR number IN [
                (avg_module_temp_c, 1), (avg_ghi, 1), (avg_power_mw, 2), (deviation * 100, 1),
                (predicted_power_mw, 2)]
        ]
    ] AS texts
    FROM ${_scored}
), fired AS (
    SELECT *,
        unnest(['thermal_anomaly', 'irradiance_drop', 'inverter_failure']) AS rule_name,
        unnest([thermal, irradiance, inverter]) AS score,
        unnest([
            format('Temperatura media del módulo ({}°C) excede umbral de 85.0°C', texts[1]),
            format('GHI medio ({} W/m²) anormalmente bajo con potencia activa ({} MW)',
                texts[2], texts[3]),
            format(
                'Desviación de potencia ({}%) excede umbral de 25%. Real: {} MW, Predicho: {} MW',
                texts[4], texts[3], texts[5])
        ]) AS message
    FROM shown
)
SELECT *, rule_name = anomaly_type AS is_strongest
FROM fired
WHERE score IS NOT NULL
