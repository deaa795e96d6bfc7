-- Each title's rating beside the labels of the reviews that contain it.
WITH titles AS (
    SELECT title, rating
    FROM movies
    WHERE title NOT IN ('', 'M', 'Up', 'Ran')
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY list_pos DESC) = 1
), labelled AS (
    SELECT review_id, (folder = 'pos')::INT AS label, coalesce(text, '') AS text
    FROM review_files
    WHERE folder IN ('pos', 'neg')
)
SELECT title, rating, count(label) AS reviews, avg(label) AS mean_label
FROM titles LEFT JOIN labelled ON contains(text, title)
GROUP BY title, rating
