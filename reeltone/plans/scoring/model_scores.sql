-- Each model's positive rate and accuracy.
WITH latest AS (
    SELECT * REPLACE (CASE WHEN p0 BETWEEN 0 AND 1 AND NOT isnan(p0) THEN p0 END AS p0)
    FROM model_predictions
    WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, model ORDER BY scored_at DESC) = 1
), labels AS (
    SELECT doc_id, contains(raw_line, '1')::INT AS label
    FROM label_lines
    WHERE regexp_full_match(raw_line, '[\t-\r ]*[01](\.0)?[\t-\r ]*')
), scores AS (
    SELECT model, count(*) AS docs, avg(prediction) AS positive_rate, count(label) AS labelled,
        count(*) FILTER (prediction = label) AS correct, correct / nullif(labelled, 0) AS accuracy
    FROM latest LEFT JOIN labels USING (doc_id)
    GROUP BY model
)
SELECT *, labelled > 0 AND row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model) = 1 AS is_best FROM scores
