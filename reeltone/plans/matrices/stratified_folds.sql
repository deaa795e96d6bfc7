-- Each class of fit rows cut into 3, 5 and 10 consecutive blocks.
WITH fit AS (
    SELECT row_id, label FROM matrix_rows WHERE split_name = 'fit' AND label IS NOT NULL
)
SELECT row_id, label,
    (ntile(3) OVER in_class - 1)::INT AS fold_3,
    (ntile(5) OVER in_class - 1)::INT AS fold_5,
    (ntile(10) OVER in_class - 1)::INT AS fold_10
FROM fit
WINDOW in_class AS (PARTITION BY label ORDER BY row_id)
