-- Naive Bayes on word presence, trained on the labelled reviews and applied to the test reviews.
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
), prior AS (
    SELECT (count(*) FILTER (folder = 'pos') + 1) / (count(*) + 2) AS positive,
        (count(*) FILTER (folder = 'neg') + 1) / (count(*) + 2) AS negative
    FROM review_files
    WHERE folder IN ('pos', 'neg')
), review_scores AS (
    SELECT review_id,
        (SELECT ln(negative) FROM prior) + coalesce(sum(log_p_0), 0) AS score_0,
        (SELECT ln(positive) FROM prior) + coalesce(sum(log_p_1), 0) AS score_1
    FROM tokens LEFT JOIN token_model USING (token)
    WHERE folder = 'test'
    GROUP BY review_id
)
SELECT review_id, split_part(file_name, '.', 1) AS name, score_0, score_1, (score_1 > score_0)::INT AS prediction
FROM review_scores JOIN review_files USING (review_id)
