-- The rated titles that each review contains.
WITH titles AS (
    SELECT title, rating
    FROM movies
    WHERE title NOT IN ('', 'M', 'Up', 'Ran')
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY list_pos DESC) = 1
)
SELECT review_id, title, rating FROM review_files JOIN titles ON contains(text, title)
