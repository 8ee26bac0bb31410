WITH ratios AS (
    SELECT plant_id, slot_start, avg_power_mw / predicted_power_mw AS power_ratio,
        list(power_ratio) OVER (PARTITION BY plant_id ORDER BY slot_start) AS so_far
    FROM ${_scored_archive}
    WHERE avg_ghi >= 50
), folded AS (
    SELECT * EXCLUDE (so_far),
        list_reduce(so_far, lambda total, ratio: greatest(total + 0.9e0 - ratio, 0), 0e0) AS drift
    FROM ratios
)
SELECT *, drift > 2 AS alarm FROM folded
