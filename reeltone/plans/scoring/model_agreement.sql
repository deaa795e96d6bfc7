-- How often each pair of models predicts the same class.
WITH latest AS (
    SELECT * REPLACE (CASE WHEN p0 BETWEEN 0 AND 1 AND NOT isnan(p0) THEN p0 END AS p0)
    FROM model_predictions
    WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, model ORDER BY scored_at DESC) = 1
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS docs,
    count(*) FILTER (a.prediction = b.prediction) AS agreed, agreed / docs AS agreement
FROM latest AS a JOIN latest AS b ON a.doc_id = b.doc_id AND a.model < b.model
GROUP BY a.model, b.model
