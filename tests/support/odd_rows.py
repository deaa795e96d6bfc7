"""Small input tables covering edge cases. All texts, titles and scores are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

from reeltone.schema import CUES

START = datetime(2024, 3, 1, tzinfo=UTC)
LARGE_ID = 2**62

TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "same same same",
    "a b a c",
    "\ufeffByte order mark,  double  blanks\u00a0and\u3000other\u0085spaces\u2028but\x1cnot\u200bthese ",
    "İSTANBUL ΟΔΟΣ ΣΟΦΟΣ Straße ÉTÉ e\u0301te\u0301 ½½ ٣٤ 映画 映 𝒜𝒜 ｚｚ 😀😀😀😀😀 snake_case _ __",
    "Great<br />film<BR /> <i>so\ngood</i> <3 </3 <!-- a <b> --> <SCRIPT>x > y</Script> <style>p</style> a < b",
    "<scr<!-- -->ipt>hidden</script> <script never closed <style>gone</style> <!-- nor this <b",
    "&amp;lt; &lt;b&gt; &AMP; &copy; it&#39;s &quot;fine&apos;&nbsp;8/10 &am<b>p;",
    "She's sure they'll say I WON'T, can't, didn't, I'd, I'm, you're gonna wanna; it's we've it’s",
    "8/10/10 and 7 / 10",
    "/10 first, on ten, 8 out of 10, 6/ 10",
    "over ten is how it starts and it ends 9/",
    "two over ten",
    "TEN/ten Height/10",
    "rated:7,5/10 ~8.5/10 a.5/10 1b2/10",
    "8,5/10",
    "1/10 but also 8/10",
    "6.8/10",
    "4/10 on 3/10/2011",
    "+9./10 -.5/100 1.2.3/10 //10 1e3/10",
    "nan/10",
    "Sooooo gooood!!!!!! :-)))) :) :)x XD xD D: ;-) \\o/ : ) ...... .... … rock-'n'-roll don't- ???",
    "Saw Red Hill and Red Hill 2, then 100% Fog (Part I)? Up there with M. Unrated is Twice as good",
    "<b>Red</b> Hill and Salt &amp; Ash, not red hill",
    "generalizations, hopping ponies; the the. THE caresses agreed relational skies",
    "x" * 3000 + " " + "long review " * 1500,
]

_WORDS = {
    "pos": "the film was great and the acting felt lovely moving!",
    "neg": "the film was awful and the plot felt boring dull?",
    "test": "the film was great awful unseen plot acting...",
}

MOVIES = [
    ("Red Hill", 8.1),
    ("Red Hill 2", 3.9),
    ("100% Fog (Part I)?", 6.8),
    ("Salt & Ash", 2.0),
    ("Unrated", None),
    ("Twice", 9.0),
    ("Twice", None),
    ("Never Named", 4.0),
    ("M", 8.0),
    ("Up", 8.0),
    ("", 9.0),
    (None, 1.0),
]
EMOTICONS = [
    ("happy", ":)"),
    ("happy", ":)"),
    ("happy", ":-)"),
    ("happy", ":-))"),
    ("happy", ": )"),
    ("laughing", "XD"),
    ("laughing", "😀"),
    ("horror", "D:"),
    ("wink", ":-"),
    ("wink", ";-)"),
    ("evil", ";-)"),
    ("heart", "<3"),
    ("broken_heart", "</3"),
    ("high_five", "\\o/"),
    ("angel", "O:-)"),
    ("unlisted", "xD"),
    ("sad", ""),
]
STOP_WORDS = ["the", "the", "a", "and", "was", "i", "don't", "hop"]
SHEETS = [
    None,
    "",
    ";only;a;header",
    ";raw;cleaned;whole corpus;bigrams\rlr;0.5;0.75 ; 0.75;n/a\rnb;;1;1.01\rlr;0.75;0,9;90%;.5;0.99\r;0.4",
    "\r\n\r\n;one\r\n svm ;NaN\n\nforest;\t0.5\n \nshort",
    "no stages\rlr;0.5",
]
LABEL_LINES = [
    "1.0",
    "0.0",
    "1",
    "0",
    " 1.0\r",
    "\t0\x0b",
    "1.0",
    "0.0",
    None,
    " ",
    "1,0",
    "0.5",
    "1.00",
    "\u00a01",
]
MODELS = [
    *(
        f"{model}_{matrix}"
        for model in ("lr", "sgd", "svc", "trees", "ada")
        for matrix in ("tf", "tw")
    ),
    "mnb_tf",
    "stack_lr",
    "stack_rf",
]


def review_files() -> list[tuple]:
    """Generate reviews: edge-case texts per folder, normal texts, unknown folders, and redelivered or late files."""
    rng = random.Random(1)
    files = [(folder, text) for folder in _WORDS for text in TEXTS]
    files += [(folder, "stray words") for folder in ("Pos", "neg/old", "unsorted")]
    for folder in rng.choices(list(_WORDS), k=90):
        files.append(
            (
                folder,
                " ".join(rng.choices(_WORDS[folder].split(), k=rng.randint(2, 25))),
            )
        )
    rng.shuffle(files)
    file_names = [
        "plain",
        ".hidden",
        "a.b.txt",
        "A.b.txt",
        *(f"{number:05d}.txt" for number in range(60)),
    ]
    ids = [-5, *range(0, 3 * (len(files) - 3), 3), LARGE_ID, LARGE_ID + 1]
    return [
        (
            review_id,
            folder,
            rng.choice(file_names),
            text,
            START + timedelta(days=rng.randint(0, 3)),
        )
        for review_id, (folder, text) in zip(ids, files, strict=True)
    ]


def _cues(rng: random.Random) -> list[int]:
    counts = [
        rng.randint(0, 4),
        2,
        rng.randint(0, 900),
        rng.randint(0, 150),
        rng.choice([0, 0, 1, 50]),
    ]
    return [
        *counts,
        *(
            int(rng.random() < 0.2 and i % 3 > 0)
            for i in range(len(CUES) - len(counts))
        ),
    ]


def matrices() -> dict[str, list[tuple]]:
    """Generate matrices with unlabelled and empty rows, orphan cells, zeros, and duplicates that sum or cancel."""
    rng = random.Random(2)
    rows, tf_cells, tw_cells = [], [], []
    for i, row_id in enumerate([-7, *range(0, 600, 5), LARGE_ID, LARGE_ID + 1]):
        split_name = ("fit", "fit", "fit", "holdout", "test")[i % 5]
        label = rng.randint(0, 1)
        if i % 29 != 28:
            known_label = None if split_name == "test" or i % 17 == 16 else label
            rows.append((row_id, split_name, known_label, *_cues(rng)))
        tw_cells.append((row_id, "separate", 2, 999, 0.1))
        if i % 13 == 12:
            continue
        columns = {
            label,
            2 + label * rng.randint(0, 1),
            LARGE_ID,
            *rng.sample(range(4, 400), 7),
        }
        tf_cells += [
            (row_id, column, rng.random() * (rng.random() > 0.1)) for column in columns
        ]
        for matrix in (("joint", 1), ("joint", 4), ("separate", 2)):
            for column in columns:
                weight = (
                    rng.random() * (matrix[1] > 1) * (-1 if column == LARGE_ID else 1)
                )
                entries = rng.choices(
                    [[weight], [weight, weight], [weight, -weight]], [18, 1, 1]
                )[0]
                tw_cells += [(row_id, *matrix, column, entry) for entry in entries]
    names = [
        "null",
        "nan",
        "été",
        "twice",
        "twice",
        "line\nbreak 100%",
        *(f"word {number}" for number in range(350)),
    ]
    return {
        "matrix_rows": rows,
        "tf_cells": tf_cells,
        "tw_cells": tw_cells,
        "feature_names": list(enumerate(names)),
    }


def scoring_log() -> dict[str, list[tuple]]:
    """Generate a log with rescored and skipped documents, duplicates, failures, and invalid probabilities and labels."""
    rng = random.Random(3)
    doc_ids = [-1, *range(70), LARGE_ID]
    log = [(9_999, "Trial", 1, None, START - timedelta(microseconds=1))]
    for doc_id in doc_ids:
        for model in MODELS:
            for hours in rng.sample(range(72), rng.choices([0, 1, 2], [1, 40, 10])[0]):
                prediction = rng.choices([0, 1, None], [30, 30, 1])[0]
                p0 = (
                    rng.random()
                    if rng.random() < 0.9
                    else rng.choice([None, math.nan, 0.0, 0.5, 1.0, 1.5])
                )
                log += [
                    (doc_id, model, prediction, p0, START + timedelta(hours=hours))
                ] * rng.choice([1, 1, 2])
    rng.shuffle(log)
    return {
        "model_predictions": log,
        "label_lines": [
            (doc_id, LABEL_LINES[doc_id % len(LABEL_LINES)])
            for doc_id in [*doc_ids[5:], 777]
        ],
        "scored_cues": [(doc_id, *_cues(rng)) for doc_id in [*doc_ids[:-3], 888]],
    }


def all_tables() -> dict[str, list[tuple]]:
    return {
        "review_files": review_files(),
        "movies": [(list_pos, *movie) for list_pos, movie in enumerate(MOVIES)],
        "emoticons": EMOTICONS,
        "stop_words": [(word,) for word in STOP_WORDS],
        "score_sheets": list(enumerate(SHEETS)),
        **matrices(),
        **scoring_log(),
    }
