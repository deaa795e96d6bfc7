-- The 16 model outputs and 27 cues of every document that has them all.
WITH latest AS (
    SELECT * REPLACE (CASE WHEN p0 BETWEEN 0 AND 1 AND NOT isnan(p0) THEN p0 END AS p0)
    FROM model_predictions
    WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, model ORDER BY scored_at DESC) = 1
), labels AS (
    SELECT doc_id, contains(raw_line, '1')::INT AS label
    FROM label_lines
    WHERE regexp_full_match(raw_line, '[\t-\r ]*[01](\.0)?[\t-\r ]*')
), outputs AS (
    SELECT doc_id,
        max(p0) FILTER (model = 'lr_tf') AS lr_tf_p0,
        max(p0) FILTER (model = 'lr_tw') AS lr_tw_p0,
        max(prediction) FILTER (model = 'sgd_tf') AS sgd_tf,
        max(prediction) FILTER (model = 'sgd_tw') AS sgd_tw,
        max(prediction) FILTER (model = 'svc_tf') AS svc_tf,
        max(prediction) FILTER (model = 'svc_tw') AS svc_tw,
        max(prediction) FILTER (model = 'mnb_tf') AS mnb_tf,
        max(p0) FILTER (model = 'mnb_tf') AS mnb_tf_p0,
        max(prediction) FILTER (model = 'trees_tf') AS trees_tf,
        max(p0) FILTER (model = 'trees_tf') AS trees_tf_p0,
        max(prediction) FILTER (model = 'trees_tw') AS trees_tw,
        max(p0) FILTER (model = 'trees_tw') AS trees_tw_p0,
        max(prediction) FILTER (model = 'ada_tf') AS ada_tf,
        max(p0) FILTER (model = 'ada_tf') AS ada_tf_p0,
        max(prediction) FILTER (model = 'ada_tw') AS ada_tw,
        max(p0) FILTER (model = 'ada_tw') AS ada_tw_p0
    FROM latest
    GROUP BY doc_id
), complete AS (
    SELECT * FROM outputs WHERE COLUMNS(*) IS NOT NULL
)
SELECT doc_id, label, complete.* EXCLUDE (doc_id), scored_cues.* EXCLUDE (doc_id)
FROM complete JOIN scored_cues USING (doc_id) LEFT JOIN labels USING (doc_id)
