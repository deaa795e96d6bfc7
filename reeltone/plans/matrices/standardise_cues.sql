-- Each row's z-score for each cue.
WITH cue_values AS (
    UNPIVOT matrix_rows ON COLUMNS(* EXCLUDE (row_id, split_name, label)) INTO NAME cue VALUE amount
)
SELECT row_id, cue, coalesce((amount - avg(amount) OVER of_cue) / nullif(stddev_pop(amount) OVER of_cue, 0), 0) AS z
FROM cue_values
WINDOW of_cue AS (PARTITION BY cue)
