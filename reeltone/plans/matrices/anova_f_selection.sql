-- The best hundredth of each TW-IDF matrix's columns by the ANOVA F score.
WITH fit AS (
    SELECT row_id, label FROM matrix_rows WHERE split_name = 'fit' AND label IS NOT NULL
), cells AS (
    SELECT fit_mode, sliding_window, row_id, col_id, sum(weight) AS weight
    FROM tw_cells SEMI JOIN matrix_rows USING (row_id)
    GROUP BY ALL
), sizes AS (
    SELECT label, count(*) AS n FROM fit GROUP BY label
), both_classes AS (
    SELECT fit_mode, sliding_window, col_id, unnest([label, 1 - label]) AS label, unnest([weight, NULL]) AS weight
    FROM cells JOIN fit USING (row_id)
), classes AS (
    SELECT fit_mode, sliding_window, col_id, label, n, coalesce(sum(weight), 0) / n AS mean,
        coalesce(sum(weight ** 2) - sum(weight) ** 2 / n, 0) AS spread,
        min(weight) < max(weight) OR (count(weight) < n AND max(abs(weight)) > 0) AS varies
    FROM both_classes JOIN sizes USING (label)
    GROUP BY fit_mode, sliding_window, col_id, label, n
), scores AS (
    SELECT fit_mode, sliding_window, col_id,
        (sum(n * mean ** 2) - sum(n * mean) ** 2 / sum(n)) / (sum(spread) / (sum(n) - 2)) AS f_score
    FROM classes
    GROUP BY ALL
    HAVING bool_or(varies)
), quotas AS (
    SELECT fit_mode, sliding_window, count(DISTINCT col_id) // 100 AS quota FROM tw_cells GROUP BY ALL
)
SELECT fit_mode, sliding_window, col_id, f_score, (row_number() OVER by_score)::INT AS rank
FROM scores JOIN quotas USING (fit_mode, sliding_window)
WHERE (SELECT count(DISTINCT label) FROM fit) = 2
WINDOW by_score AS (PARTITION BY fit_mode, sliding_window ORDER BY round(f_score, 6) DESC, col_id DESC)
QUALIFY rank <= quota
