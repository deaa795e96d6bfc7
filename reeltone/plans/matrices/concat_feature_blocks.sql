-- The TF-IDF, TW-IDF and cue cells under one column numbering.
WITH cue_names AS (
    SELECT [
        'excla', 'inter', 'n_chars', 'wordcount', 'susp', 'happy', 'laughing', 'sad', 'cry', 'happy_cry',
        'horror', 'surprised', 'kiss', 'wink', 'tongue', 'skeptical', 'neutral', 'angel', 'evil',
        'high_five', 'heart', 'broken_heart', 'angry', 'good_movie', 'bad_movie', 'good_grade',
        'bad_grade'
    ] AS names
), cues AS (
    SELECT unnest(names) AS cue, generate_subscripts(names, 1) AS place FROM cue_names
), cue_values AS (
    UNPIVOT matrix_rows ON COLUMNS(* EXCLUDE (row_id, split_name, label)) INTO NAME cue VALUE amount
), blocks AS (
    SELECT 1 AS block_no, row_id, col_id, weight FROM tf_cells
    UNION ALL
    SELECT 2, row_id, col_id, sum(weight)
    FROM tw_cells
    WHERE fit_mode = 'joint' AND sliding_window = 4
    GROUP BY row_id, col_id
    UNION ALL
    SELECT 3, row_id, place, amount FROM cue_values JOIN cues USING (cue)
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY block_no, col_id) - 1 AS position FROM blocks
)
SELECT row_id, position, ['tf', 'tw', 'cue'][block_no] AS block, weight
FROM numbered SEMI JOIN matrix_rows USING (row_id)
WHERE weight <> 0
