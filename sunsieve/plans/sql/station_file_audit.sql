WITH split AS (
    SELECT *, [regexp_replace(it, '^"(.*)"$', '\1') FOR it IN string_split(line, ',')] AS fields
    FROM station_csv_lines
    WHERE line NOT IN (
        '', 'station_id,date_time,nwp_ghi,lmd_ghi,ambient_temp_c,wind_speed_ms,local_power_output')
), timed AS (
    SELECT *, CASE
        WHEN len(fields) = 7
            AND fields[1] SIMILAR TO '\d{1,18}'
            AND fields[2] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
            AND fields[2] >= '0001'
            AND list_bool_and(
                [it SIMILAR TO '|NaN|-?\d+(\.\d+)?([eE][+-]?\d+)?' FOR it IN fields[3:]])
        THEN try_cast(fields[2] AS TIMESTAMPTZ)
    END AS date_time
    FROM split
)
SELECT file_name, count(date_time) AS record_count, count(*) - count(date_time) AS broken_count,
    min(line_number) FILTER (date_time IS NULL) AS first_broken_line,
    min(date_time) AS first_time, max(date_time) AS last_time
FROM timed
GROUP BY file_name
