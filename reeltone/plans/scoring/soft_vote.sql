-- The mean of two models' latest probabilities.
WITH probabilities AS (
    SELECT doc_id, model, p0
    FROM model_predictions
    WHERE p0 BETWEEN 0 AND 1 AND NOT isnan(p0)
    QUALIFY row_number() OVER (PARTITION BY doc_id, model ORDER BY scored_at DESC) = 1
)
SELECT doc_id, count(*)::INT AS voters, avg(p0) AS mean_p0, (avg(p0) < 0.5)::INT AS prediction
FROM probabilities
WHERE model IN ('lr_tf', 'sgd_tf')
GROUP BY doc_id
