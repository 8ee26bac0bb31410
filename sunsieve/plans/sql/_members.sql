-- For texts(id, text): the last member under each top-level key of those that are objects.
SELECT objects.id, member.key,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN member.type = 'VARCHAR' THEN 'string'
         ELSE lower(member.type)
    END AS type,
    member.value ->> '$' AS value
FROM (SELECT id, CASE WHEN kind = 'OBJECT' THEN text END AS text FROM ${_json_kinds}) objects,
    json_each(objects.text) member
QUALIFY row_number() OVER (PARTITION BY objects.id, member.key ORDER BY member.id DESC) = 1
