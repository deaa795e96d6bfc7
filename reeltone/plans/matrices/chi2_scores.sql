-- The chi-square of each TF-IDF column's class sums over the fit rows.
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
)
SELECT col_id, feature, sum_0, sum_1, chi2 FROM column_scores LEFT JOIN feature_names USING (col_id)
