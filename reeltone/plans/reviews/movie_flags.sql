-- How many rated titles each review contains, and whether one is rated well or badly.
WITH titles AS (
    SELECT title, rating
    FROM movies
    WHERE title NOT IN ('', 'M', 'Up', 'Ran')
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY list_pos DESC) = 1
)
SELECT review_id, count(title)::INT AS n_titles,
    coalesce(max(rating) > 6.8, false) AS good_movie, coalesce(min(rating) < 4, false) AS bad_movie
FROM review_files LEFT JOIN titles ON contains(text, title)
GROUP BY review_id
