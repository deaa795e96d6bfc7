-- The stacked models' current predictions as numbered lines.
WITH latest AS (
    SELECT * REPLACE (CASE WHEN p0 BETWEEN 0 AND 1 AND NOT isnan(p0) THEN p0 END AS p0)
    FROM model_predictions
    WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, model ORDER BY scored_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY doc_id) - 1 AS line_no
    FROM latest
    WHERE model IN ('stack_lr', 'stack_rf')
)
SELECT model, doc_id, line_no, printf('%05d', line_no) || chr(9) || prediction || '.0' AS line FROM numbered
