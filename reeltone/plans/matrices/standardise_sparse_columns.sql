-- The mean, deviation and extreme z-scores of each TW-IDF column; absent cells are 0.
WITH cells AS (
    SELECT fit_mode, sliding_window, row_id, col_id, sum(weight) AS weight
    FROM tw_cells SEMI JOIN matrix_rows USING (row_id)
    GROUP BY ALL
), centred AS (
    SELECT *, sum(weight) OVER (PARTITION BY fit_mode, sliding_window, col_id) / n AS mean
    FROM (SELECT *, (SELECT count(*) FROM matrix_rows) AS n FROM cells)
), summaries AS (
    SELECT fit_mode, sliding_window, col_id, n, mean,
        sum((weight - mean) ** 2) + (n - count(*)) * mean ** 2 AS squares,
        least(min(weight), CASE WHEN count(*) < n THEN 0 END) AS lowest,
        greatest(max(weight), CASE WHEN count(*) < n THEN 0 END) AS highest
    FROM centred
    GROUP BY fit_mode, sliding_window, col_id, n, mean
)
SELECT fit_mode, sliding_window, col_id, mean, coalesce(spread, 0) AS deviation,
    coalesce(-mean / spread, 0) AS z_absent,
    coalesce((lowest - mean) / spread, 0) AS z_min,
    coalesce((highest - mean) / spread, 0) AS z_max
FROM (SELECT *, CASE WHEN lowest < highest THEN sqrt(squares / n) END AS spread FROM summaries)
