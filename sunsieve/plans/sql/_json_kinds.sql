-- For texts(id, text): the JSON type of the text, or null if it is not exactly one value.
-- DuckDB also takes trailing commas and other spellings of NaN and infinity.
SELECT id, text,
    CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(\\.|[^"\\])*"|NaN|Infinity', '0', 'g'), ',\s*[\]}]|(?i:nan|inf)')
    THEN json_type(text) END AS kind
FROM texts
