-- The test reviews, numbered on their own and after the labelled ones.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY review_id) - 1 AS position FROM review_files WHERE folder = 'test'
)
SELECT review_id, position,
    position + (SELECT count(*) FROM review_files WHERE folder IN ('pos', 'neg')) AS joint_position,
    split_part(file_name, '.', 1) AS name, coalesce(text, '') AS text
FROM numbered
