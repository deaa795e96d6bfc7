-- Each model's scorings, positive rate and accuracy per UTC day.
WITH labels AS (
    SELECT doc_id, contains(raw_line, '1')::INT AS label
    FROM label_lines
    WHERE regexp_full_match(raw_line, '[\t-\r ]*[01](\.0)?[\t-\r ]*')
), successful AS (
    SELECT DISTINCT doc_id, model, scored_at, prediction FROM model_predictions WHERE prediction IS NOT NULL
)
SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS day, count(*) AS scorings,
    avg(prediction) AS positive_rate, count(label) AS labelled, avg((prediction = label)::INT) AS accuracy
FROM successful LEFT JOIN labels USING (doc_id)
GROUP BY ALL
