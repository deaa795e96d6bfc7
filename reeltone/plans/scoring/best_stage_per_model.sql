-- The earliest stage at which each model of a sheet did best.
WITH records AS (
    SELECT sheet_id, generate_subscripts(lines, 1) - 1 AS record_no,
        list_transform(string_split(unnest(lines), ';'), lambda field: trim(field, ' ')) AS fields
    FROM (SELECT sheet_id, regexp_extract_all(raw_text, '[^\r\n]+') AS lines FROM score_sheets)
), stages AS (
    SELECT sheet_id, generate_subscripts(fields, 1) - 1 AS stage_no, unnest(fields) AS stage, len(fields) - 1 AS n
    FROM records
    WHERE record_no = 0
), accuracies AS (
    SELECT sheet_id, record_no::INT AS record_no, stage_no::INT AS stage_no, fields[1] AS model,
        CASE WHEN stage_no = n - 1 THEN 'full base' ELSE stage END AS stage,
        CASE WHEN regexp_full_match(fields[stage_no + 1], '[0-9]+(\.[0-9]+)?')
            AND try_cast(fields[stage_no + 1] AS DOUBLE) <= 1
        THEN try_cast(fields[stage_no + 1] AS DOUBLE) END AS accuracy
    FROM records JOIN stages USING (sheet_id)
    WHERE record_no > 0 AND stage_no > 0
)
SELECT sheet_id, model, stage_no, stage, accuracy AS best_accuracy,
    count(*) OVER (PARTITION BY sheet_id, model) AS scores
FROM accuracies
WHERE accuracy IS NOT NULL AND model <> ''
QUALIFY row_number() OVER (PARTITION BY sheet_id, model ORDER BY accuracy DESC, stage_no) = 1
