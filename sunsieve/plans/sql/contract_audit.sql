WITH texts AS ${_message_texts},
audited AS (
    SELECT count(*) AS total FROM raw_messages JOIN ${_json_kinds} ON id = message_id
    WHERE kind = 'OBJECT'
), seen AS (
    SELECT key,
        nullif(CASE type WHEN 'number' THEN value::DOUBLE
                         WHEN 'boolean' THEN (value = 'true')::DOUBLE END, 'NaN') AS number
    FROM raw_messages JOIN ${_members} ON id = message_id
)
SELECT field_id, contract_version, field_name,
    (FROM audited) AS audited_count,
    CASE WHEN is_required THEN (FROM audited) - count(key) ELSE 0 END AS missing_count,
    count(*) FILTER (number < min_value) AS below_count,
    count(*) FILTER (number > max_value) AS above_count
FROM contract_fields LEFT JOIN seen ON key = field_name
GROUP BY field_id, contract_version, field_name, is_required
