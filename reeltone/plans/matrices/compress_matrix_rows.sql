-- Every row of every TW-IDF matrix as sorted lists, with the number of cells before it.
WITH cells AS (
    SELECT fit_mode, sliding_window, row_id, col_id, sum(weight) AS weight
    FROM tw_cells SEMI JOIN matrix_rows USING (row_id)
    GROUP BY ALL
), matrices AS (
    SELECT list(DISTINCT {'fit_mode': fit_mode, 'sliding_window': sliding_window}) AS names FROM tw_cells
), every_row AS (
    SELECT row_id, unnest((SELECT names FROM matrices), recursive := true) FROM matrix_rows
), packed AS (
    SELECT fit_mode, sliding_window, row_id,
        coalesce(list(col_id ORDER BY col_id) FILTER (weight <> 0), []) AS col_ids,
        coalesce(list(weight ORDER BY col_id) FILTER (weight <> 0), []) AS weights
    FROM every_row LEFT JOIN cells USING (fit_mode, sliding_window, row_id)
    GROUP BY ALL
)
SELECT fit_mode, sliding_window, row_id,
    (sum(len(col_ids)) OVER in_matrix - len(col_ids))::BIGINT AS row_start, col_ids, weights
FROM packed
WINDOW in_matrix AS (PARTITION BY fit_mode, sliding_window ORDER BY row_id)
