WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, [hit FOR hit IN [
        {'place': i - 1, 'label': CASE
            WHEN words[i:i + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
            WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
            WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
        END} FOR i IN range(1, len(words))] IF hit.label IS NOT NULL] AS hits
    FROM split
)
SELECT doc_id, n_words, len(hits) AS n_base,
       hits[1].place AS first_word, hits[-1].place AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([hit.label FOR hit IN hits])), ','), '')
           AS base_labels
FROM found
