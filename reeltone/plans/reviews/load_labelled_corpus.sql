-- The labelled reviews, positive ones first.
SELECT review_id, row_number() OVER (ORDER BY folder DESC, review_id) - 1 AS position, file_name,
    (folder = 'pos')::INT AS label, coalesce(text, '') AS text
FROM review_files
WHERE folder IN ('pos', 'neg')
