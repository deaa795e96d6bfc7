-- Each TW-IDF cell divided by its column's largest magnitude among the fit rows.
WITH fit AS (
    SELECT row_id, label FROM matrix_rows WHERE split_name = 'fit' AND label IS NOT NULL
), cells AS (
    SELECT fit_mode, sliding_window, row_id, col_id, sum(weight) AS weight
    FROM tw_cells SEMI JOIN matrix_rows USING (row_id)
    GROUP BY ALL
)
SELECT fit_mode, sliding_window, row_id, col_id,
    weight / coalesce(nullif(max(abs(weight)) FILTER (label IS NOT NULL) OVER in_column, 0), 1) AS scaled
FROM cells LEFT JOIN fit USING (row_id)
WINDOW in_column AS (PARTITION BY fit_mode, sliding_window, col_id)
