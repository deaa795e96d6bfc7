-- The majority of three models; the fourth has weight 0.
WITH latest AS (
    SELECT * REPLACE (CASE WHEN p0 BETWEEN 0 AND 1 AND NOT isnan(p0) THEN p0 END AS p0)
    FROM model_predictions
    WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, model ORDER BY scored_at DESC) = 1
)
SELECT doc_id,
    (count(*) FILTER (prediction = 0 AND model <> 'mnb_tf'))::INT AS votes_0,
    (count(*) FILTER (prediction = 1 AND model <> 'mnb_tf'))::INT AS votes_1,
    (votes_1 > votes_0)::INT AS prediction
FROM latest
WHERE model IN ('lr_tf', 'sgd_tf', 'svc_tf', 'mnb_tf')
GROUP BY doc_id
