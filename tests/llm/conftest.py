import random

import pytest
from tests.llm.rows import apply_random_edits, make_random_texts, prose
from tests.support.tables import read_records


@pytest.fixture(scope="session")
def sample_texts(sample_source) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_records(f"{sample_source}/documents.parquet")
    }


@pytest.fixture(scope="session")
def hard_texts():
    """Return a large cluster with outliers, duplicates, an edit chain, boilerplate, and pairs around the threshold."""
    rng, edit_chain = random.Random(0), [prose(60, 2)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *(apply_random_edits(prose(60, 1), rng.randint(1, 5), rng) for _ in range(200)),
        *[prose(30, 3), prose(30, 3).replace("a", "A").replace(" ", "\n ")] * 70,
        *edit_chain,
        *(
            f"{prose(40, 4)} {prose(rng.randint(4, 20), seed)}"
            for seed in range(100, 220)
        ),
        *(
            prose(n_words, seed)
            for seed in range(300, 340)
            for n_words in (41, 51 + seed % 2)
        ),
        *make_random_texts(["a ", "b ", "c "], 60, longest=9),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -50))
