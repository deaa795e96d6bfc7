-- The word-presence model once every labelled review has arrived.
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
), token_model AS (
    SELECT *,
        ln((reviews_0 + 1) / sum(reviews_0 + 1) OVER ()) AS log_p_0,
        ln((reviews_1 + 1) / sum(reviews_1 + 1) OVER ()) AS log_p_1
    FROM token_counts
)
SELECT token, reviews_0, reviews_1, log_p_0, log_p_1 FROM token_model
