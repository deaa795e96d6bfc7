-- The first 100 documents that the logistic stack calls negative and the forest stack positive.
WITH latest AS (
    SELECT * REPLACE (CASE WHEN p0 BETWEEN 0 AND 1 AND NOT isnan(p0) THEN p0 END AS p0)
    FROM model_predictions
    WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, model ORDER BY scored_at DESC) = 1
), disputed AS (
    SELECT doc_id FROM latest WHERE model = 'stack_lr' AND prediction = 0
    INTERSECT
    SELECT doc_id FROM latest WHERE model = 'stack_rf' AND prediction = 1
)
SELECT doc_id, (row_number() OVER (ORDER BY doc_id))::INT AS rank, count(*) OVER () AS total
FROM disputed
QUALIFY rank <= 100
