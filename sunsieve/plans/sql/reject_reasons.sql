WITH texts AS ${_message_texts}
SELECT id AS message_id, key AS field_name, reason FROM ${_checked_fields} WHERE reason IS NOT NULL
UNION ALL
SELECT id, 'payload',
    CASE WHEN text IS NULL THEN 'encoding' WHEN kind IS NULL THEN 'json' ELSE 'not_object' END
FROM ${_json_kinds}
WHERE kind IS DISTINCT FROM 'OBJECT'
