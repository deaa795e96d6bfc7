"""Split Arrow batches of tokenised reviews into chunks to bound memory use.

Spark puts thousands of reviews in a batch regardless of their length, and the intermediate arrays for graphs and
n-grams take several hundred bytes per token.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reeltone.worker_memory import release_unused_memory

CHUNK_TOKENS = 2**16


def token_chunks(
    batches: Iterable[pa.RecordBatch], column: str, n_tokens: int = CHUNK_TOKENS
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in slices of about ``n_tokens`` tokens in the list column ``column``. Rows are never split."""
    for batch in batches:
        lengths = batch[column].value_lengths().fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // n_tokens, prepend=-1)
        )
        for start, end in itertools.pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:end]
        release_unused_memory()
