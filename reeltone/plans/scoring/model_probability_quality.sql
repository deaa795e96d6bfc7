-- Each model's AUC, Brier score and calibration error on the labelled documents.
WITH labelled AS (
    SELECT model, max_by(p0, scored_at) AS p0, any_value(regexp_extract(raw_line, '[01]')::INT) AS label
    FROM model_predictions JOIN label_lines USING (doc_id)
    WHERE p0 BETWEEN 0 AND 1 AND regexp_full_match(raw_line, '[\t-\r ]*[01](\.0)?[\t-\r ]*')
    GROUP BY model, doc_id
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY p0) + (count(*) OVER (PARTITION BY model, p0) - 1) / 2 AS mid_rank
    FROM labelled
), bins AS (
    SELECT model, count(*) AS n, sum(1 - label) AS n_0, sum((1 - label) * mid_rank) AS ranks_0,
        sum((1 - label - p0) ** 2) AS squared_error, abs(sum(p0) - sum(1 - label)) AS gap
    FROM ranked
    GROUP BY model, least(floor(10 * p0), 9)
)
SELECT model, sum(n)::BIGINT AS docs,
    (sum(ranks_0) - sum(n_0) * (sum(n_0) + 1) / 2) / nullif(sum(n_0) * sum(n - n_0), 0) AS auc,
    sum(squared_error) / docs AS brier, sum(gap) / docs AS calibration_error
FROM bins
GROUP BY model
