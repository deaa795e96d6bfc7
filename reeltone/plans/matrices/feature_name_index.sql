-- The named TF-IDF columns and then the cues, each with its number of non-zero rows.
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
), known_cells AS (
    SELECT col_id, weight FROM tf_cells SEMI JOIN matrix_rows USING (row_id)
), described AS (
    SELECT 0 AS place, col_id, feature, count(*) FILTER (weight <> 0) AS nonzero_rows
    FROM feature_names LEFT JOIN known_cells USING (col_id)
    GROUP BY col_id, feature
    UNION ALL
    SELECT place, NULL, cue, count(*) FILTER (amount <> 0)
    FROM cues LEFT JOIN cue_values USING (cue)
    GROUP BY place, cue
)
SELECT row_number() OVER (ORDER BY place, col_id) - 1 AS position, col_id, feature, nonzero_rows FROM described
