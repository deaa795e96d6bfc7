-- The accuracy of a blend of two models at the weights 0, 0.1, ..., 10.
WITH probabilities AS (
    SELECT doc_id, model, p0
    FROM model_predictions
    WHERE p0 BETWEEN 0 AND 1 AND NOT isnan(p0)
    QUALIFY row_number() OVER (PARTITION BY doc_id, model ORDER BY scored_at DESC) = 1
), labels AS (
    SELECT doc_id, contains(raw_line, '1')::INT AS label
    FROM label_lines
    WHERE regexp_full_match(raw_line, '[\t-\r ]*[01](\.0)?[\t-\r ]*')
), tried AS (
    SELECT label, 1 - a.p0 AS a, 1 - b.p0 AS b, unnest(range(101)) AS step
    FROM labels JOIN probabilities AS a USING (doc_id) JOIN probabilities AS b USING (doc_id)
    WHERE a.model = 'lr_tf' AND b.model = 'sgd_tf'
), counts AS (
    SELECT step::INT AS step, step / 10 AS weight, count(label) AS docs,
        count(*) FILTER (((step / 10 * a + b) / (1 + step / 10) > 0.5)::INT = label) AS correct
    FROM range(101) AS steps(step) LEFT JOIN tried USING (step)
    GROUP BY steps.step
)
SELECT *, correct / nullif(docs, 0) AS accuracy, row_number() OVER (ORDER BY correct DESC, step) = 1 AS is_best
FROM counts
