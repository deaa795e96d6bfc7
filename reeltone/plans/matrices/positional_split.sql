-- The labelled fit rows, then the holdout rows; the last fifth is layer 2.
WITH numbered AS (
    SELECT row_id, label, row_number() OVER (ORDER BY split_name, row_id) - 1 AS position, count(*) OVER () AS n
    FROM matrix_rows
    WHERE split_name IN ('fit', 'holdout') AND label IS NOT NULL
)
SELECT row_id, position, label, CASE WHEN position < n - n // 5 THEN 1 ELSE 2 END AS layer FROM numbered
