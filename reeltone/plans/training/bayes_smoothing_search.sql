-- The 10-fold accuracy of multinomial naive Bayes at 50 smoothings.
WITH fit AS (
    SELECT row_id, label FROM matrix_rows WHERE split_name = 'fit' AND label IS NOT NULL
), steps AS (
    SELECT step, 10 ** (6 * step / 49 - 6) AS alpha FROM range(50) AS steps(step)
), folded AS (
    SELECT *, ntile(10) OVER (PARTITION BY label ORDER BY row_id) - 1 AS fold FROM fit
), training AS (
    SELECT row_id, label AS class, unnest([other FOR other IN range(10) IF other <> fold]) AS fold FROM folded
), column_sums AS (
    SELECT fold, class, col_id, sum(weight) AS amount FROM training JOIN tf_cells USING (row_id) GROUP BY ALL
), classes AS (
    SELECT fold, class, count(DISTINCT row_id) AS size, coalesce(sum(weight), 0) AS total,
        (SELECT greatest(count(DISTINCT col_id), 1) FROM tf_cells) AS width, unnest(range(50)) AS step
    FROM training LEFT JOIN tf_cells USING (row_id)
    GROUP BY fold, class
), scores AS (
    SELECT step, row_id, label, class,
        ln(size) + coalesce(sum(weight * ln((coalesce(amount, 0) + alpha) / (total + alpha * width))), 0) AS score
    FROM folded JOIN classes USING (fold) JOIN steps USING (step)
        LEFT JOIN tf_cells USING (row_id) LEFT JOIN column_sums USING (fold, class, col_id)
    GROUP BY step, row_id, label, class, size
), outcomes AS (
    SELECT step, coalesce(first(class ORDER BY score DESC, class), 0) = label AS is_right
    FROM (SELECT *, unnest(range(50)) AS step FROM fit) LEFT JOIN scores USING (step, row_id, label)
    GROUP BY step, row_id, label
)
SELECT step::INT AS step, alpha, count(*) FILTER (is_right) AS correct,
    correct / nullif(count(is_right), 0) AS accuracy,
    row_number() OVER (ORDER BY count(*) FILTER (is_right) DESC, steps.step) = 1 AS is_best
FROM steps LEFT JOIN outcomes USING (step)
GROUP BY steps.step, alpha
