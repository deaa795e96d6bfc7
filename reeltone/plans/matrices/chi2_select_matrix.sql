-- The TF-IDF matrix cut to the 10,000 columns with the highest chi-square.
WITH fit AS (
    SELECT row_id, label FROM matrix_rows WHERE split_name = 'fit' AND label IS NOT NULL
), class_sums AS (
    SELECT col_id, sum(weight * (1 - label)) AS sum_0, sum(weight * label) AS sum_1,
        sum(weight) * (SELECT avg(1 - label) FROM fit) AS expected_0,
        sum(weight) * (SELECT avg(label) FROM fit) AS expected_1
    FROM tf_cells JOIN fit USING (row_id)
    GROUP BY col_id
    HAVING sum(weight) > 0
), column_scores AS (
    SELECT col_id, sum_0, sum_1,
        coalesce((sum_0 - expected_0) ** 2 / nullif(expected_0, 0), 0)
            + coalesce((sum_1 - expected_1) ** 2 / nullif(expected_1, 0), 0) AS chi2
    FROM class_sums
), kept AS (
    SELECT col_id, (row_number() OVER (ORDER BY col_id) - 1)::INT AS new_col
    FROM (SELECT col_id FROM column_scores ORDER BY round(chi2, 9) DESC, col_id DESC LIMIT 10000)
)
SELECT row_id, col_id, split_name, new_col, weight
FROM tf_cells JOIN kept USING (col_id) JOIN matrix_rows USING (row_id)
WHERE weight <> 0
