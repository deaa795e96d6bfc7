"""Input table schemas and column names shared across jobs."""

COUNTED_CUES = ("excla", "inter", "n_chars", "wordcount", "susp")
# Emoticon categories, in cue column order.
EMOTICON_CUES = (
    "happy",
    "laughing",
    "sad",
    "cry",
    "happy_cry",
    "horror",
    "surprised",
    "kiss",
    "wink",
    "tongue",
    "skeptical",
    "neutral",
    "angel",
    "evil",
    "high_five",
    "heart",
    "broken_heart",
    "angry",
)
MOVIE_CUES = ("good_movie", "bad_movie")
GRADE_CUES = ("good_grade", "bad_grade")

# Cues (hand-crafted features) used with the TF-IDF matrix and the TW-IDF matrices, respectively.
CUES = (*COUNTED_CUES, *EMOTICON_CUES, *MOVIE_CUES, *GRADE_CUES)
GRAPH_CUES = (
    "wordcount",
    "excla",
    "inter",
    "n_chars",
    "susp",
    *EMOTICON_CUES,
    *GRADE_CUES,
)

# Composite key that identifies a TW-IDF matrix in ``tw_cells``.
MATRIX_KEY = ("fit_mode", "sliding_window")
FIT_MODES = ("joint", "separate")
# Default TW-IDF matrix for models, used unless a job compares all matrices.
MODEL_MATRIX = ("joint", 4)

# Data type of a sparse matrix row: its stored cells in column order.
SPARSE_ROW = "array<struct<col_id:bigint,weight:double>>"

_CUE_FIELDS = ", ".join(f"{cue} int" for cue in CUES)

TABLES = {
    "review_files": "review_id bigint, folder string, file_name string, text string, modified_at timestamp",
    "movies": "list_pos bigint, title string, rating double",
    "emoticons": "category string, symbol string",
    "stop_words": "word string",
    "matrix_rows": f"row_id bigint, split_name string, label int, {_CUE_FIELDS}",
    "tf_cells": "row_id bigint, col_id bigint, weight double",
    "tw_cells": "row_id bigint, fit_mode string, sliding_window int, col_id bigint, weight double",
    "feature_names": "col_id bigint, feature string",
    "model_predictions": "doc_id bigint, model string, prediction int, p0 double, scored_at timestamp",
    "scored_cues": f"doc_id bigint, {_CUE_FIELDS}",
    "label_lines": "doc_id bigint, raw_line string",
    "score_sheets": "sheet_id bigint, raw_text string",
}
