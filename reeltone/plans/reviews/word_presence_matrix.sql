-- Which tokens of the labelled reviews each labelled and test review holds.
WITH trimmed AS (
    SELECT review_id, folder,
        regexp_replace(coalesce(text, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM review_files
), tokens AS (
    SELECT DISTINCT review_id, folder, unnest(string_split(text, ' ')) AS token FROM trimmed
), token_counts AS (
    SELECT token, count(*) FILTER (folder = 'neg') AS reviews_0, count(*) FILTER (folder = 'pos') AS reviews_1
    FROM tokens
    WHERE folder IN ('pos', 'neg')
    GROUP BY token
), numbered AS (
    SELECT token, row_number() OVER (ORDER BY token) - 1 AS col_id FROM token_counts
)
SELECT review_id, CASE folder WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label, col_id
FROM tokens JOIN numbered USING (token)
WHERE folder IN ('pos', 'neg', 'test')
