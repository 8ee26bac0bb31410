-- For grouped(key, event_ts, lmd_ghi, power_mw, module_temp_c): the rounded metrics per key.
-- Values are read from their shortest text as whole multiples of 1e-18, and rounded half to even.
WITH exact AS (
    SELECT key, event_ts,
        replace(COLUMNS('^(lmd_ghi|power_mw|module_temp_c)$')::VARCHAR::DECIMAL(38, 18)::VARCHAR,
            '.', '')::HUGEINT
    FROM grouped
), totals AS (
    SELECT key, min(event_ts) AS window_start, max(event_ts) AS window_end, count(*) AS readings,
        [
            {total: sum(lmd_ghi), step: count(*) * 10000000000000000::HUGEINT},
            {total: sum(power_mw), step: count(*) * 100000000000000::HUGEINT},
            {total: max(power_mw), step: 100000000000000::HUGEINT},
            {total: min(power_mw), step: 100000000000000::HUGEINT},
            {total: sum(module_temp_c), step: count(*) * 100000000000000000::HUGEINT}
        ] AS fractions
    FROM exact
    GROUP BY key
), rounded AS (
    SELECT *, [
        sign(it.total) * (abs(it.total) // it.step + (
            2 * (abs(it.total) % it.step) + abs(it.total) // it.step % 2 > it.step)::INTEGER)
        FOR it IN fractions
    ] AS steps
    FROM totals
)
SELECT key.*, window_start, window_end,
    steps[1] / 100 AS avg_ghi, steps[2] / 10000 AS avg_power_mw, steps[3] / 10000 AS max_power_mw,
    steps[4] / 10000 AS min_power_mw, steps[5] / 10 AS avg_module_temp_c, readings AS reading_count
FROM rounded
