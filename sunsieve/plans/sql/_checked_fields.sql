-- For texts(id, text): each contract field and each further key of the objects, with its fault.
WITH expected AS (
    SELECT id, contract.* FROM ${_json_kinds}, ${_contract} contract WHERE kind = 'OBJECT'
), typed AS (
    SELECT *,
        regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
        CASE WHEN type = 'boolean' THEN (value = 'true')::DOUBLE
             WHEN type = 'number' OR type = 'string'
                 AND regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN stripped::DOUBLE
        END AS number,
        CASE WHEN regexp_full_match(stripped,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(stripped AS TIMESTAMPTZ) END AS instant
    FROM expected FULL JOIN ${_members} USING (id, key)
)
SELECT *,
    CASE WHEN wanted IS NULL THEN 'extra'
         WHEN coalesce(type, 'null') = 'null' THEN CASE WHEN required THEN 'missing' END
         WHEN wanted = 'number' THEN
             CASE WHEN number IS NULL THEN 'type'
                  WHEN number NOT BETWEEN low AND high THEN 'range' END
         WHEN type <> 'string' THEN 'type'
         WHEN length(stripped) < low OR length(stripped) > high THEN 'length'
         WHEN key = 'sensor_type'
             AND stripped NOT IN ('irradiance', 'inverter', 'temperature', 'weather') THEN 'enum'
         WHEN key = 'timestamp' AND instant IS NULL THEN 'format'
    END AS reason
FROM typed
