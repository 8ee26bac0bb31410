WITH texts AS ${_message_texts},
accepted AS (
    SELECT message_id AS id, plant_id, count(*) OVER (PARTITION BY plant_id) AS total
    FROM ${parse_readings}
), gaps AS (
    SELECT DISTINCT id, unnest([
        CASE WHEN key = 'event_id' AND NOT regexp_full_match(
            stripped, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'id_not_uuid' END,
        CASE WHEN wanted = 'number' AND type IN ('string', 'boolean') THEN 'number_as_' || type END,
        CASE WHEN key = 'timestamp' AND NOT regexp_full_match(
            stripped, '.{10}T.*(Z|[+-]\d\d:\d\d)') THEN 'loose_timestamp' END,
        CASE WHEN wanted = 'text' AND stripped <> value THEN 'padded_text' END
    ]) AS gap
    FROM ${_checked_fields}
)
SELECT plant_id, gap, count(*) AS message_count, count(*) / max(total) AS share
FROM accepted JOIN gaps USING (id)
WHERE gap IS NOT NULL
GROUP BY ALL
