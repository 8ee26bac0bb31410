WITH texts AS ${_message_texts},
members AS ${_members},
named_plants AS (SELECT id, value AS plant FROM members WHERE key = 'plant_id' AND type = 'string')
SELECT key AS field_name, type AS json_type,
    count(DISTINCT id) AS message_count, count(DISTINCT plant) AS plant_count,
    min(publish_ts) AS first_seen, max(publish_ts) AS last_seen
FROM members LEFT JOIN named_plants USING (id) JOIN raw_messages ON message_id = id
WHERE key NOT IN (SELECT key FROM ${_contract})
GROUP BY ALL
