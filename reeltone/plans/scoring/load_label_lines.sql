-- Each raw label line as a label and a status.
WITH labels AS (
    SELECT doc_id, contains(raw_line, '1')::INT AS label
    FROM label_lines
    WHERE regexp_full_match(raw_line, '[\t-\r ]*[01](\.0)?[\t-\r ]*')
)
SELECT doc_id, label,
    CASE
        WHEN label IS NOT NULL THEN 'ok'
        WHEN regexp_matches(raw_line, '[^\t-\r ]') THEN 'invalid'
        ELSE 'missing'
    END AS status
FROM label_lines LEFT JOIN labels USING (doc_id)
