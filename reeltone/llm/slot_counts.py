"""Find potentially frequent hashes with a distributed counter table that is too large for one process.

The counters are partitioned into pages. Each task emits one row per page with the slot offsets it saw and their
counts, at about three bytes per slot. Each page is aggregated in a fixed-size array regardless of how many rows it
receives, and a hot key adds only one entry to each of those rows.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltone.llm.batches import Batches, as_binary, flatten, map_batches, run_starts

PAGE_POWER = 16


def find_frequent_slots(
    df: DataFrame,
    extract_slots: Callable[[Batches], Iterable[np.ndarray]],
    min_count: int,
) -> DataFrame:
    """Return each ``slot`` that occurs at least ``min_count`` times in the output of ``extract_slots`` across all partitions."""
    count_dtype = np.min_scalar_type(min_count)

    def pack_partial_counts(occurrences: np.ndarray) -> dict:
        occurrences.sort()
        starts = run_starts(occurrences)
        slots = occurrences[starts]
        counts = np.minimum(np.diff(starts, append=len(occurrences)), min_count).astype(
            count_dtype
        )
        page_bounds = np.append(run_starts(slots >> PAGE_POWER), len(slots))
        return {
            "page": slots[page_bounds[:-1]].astype(np.int64) >> PAGE_POWER,
            "places": as_binary(slots.astype(np.uint16), page_bounds),
            "counts": as_binary(counts, page_bounds),
        }

    def merge_and_filter_counts(batches: Batches) -> Iterator[dict]:
        chunks = itertools.chain.from_iterable(map(_split_by_page, batches))
        for page, page_chunks in itertools.groupby(
            chunks, lambda chunk: chunk["page"][0].as_py()
        ):
            partial_counts = (
                (
                    flatten(chunk["places"], np.uint16)[0],
                    flatten(chunk["counts"], count_dtype)[0],
                )
                for chunk in page_chunks
            )
            totals = sum(
                np.bincount(offsets, counts, 2**PAGE_POWER)
                for offsets, counts in partial_counts
            )
            yield {"slot": page << PAGE_POWER | np.flatnonzero(totals >= min_count)}

    pages = map_batches(
        df,
        lambda batches: map(pack_partial_counts, extract_slots(batches)),
        "page bigint, places binary, counts binary",
    )
    return map_batches(
        pages.repartition("page").sortWithinPartitions("page"),
        merge_and_filter_counts,
        "slot bigint",
    )


def _split_by_page(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    bounds = [*run_starts(batch["page"].to_numpy()).tolist(), len(batch)]
    return (batch[start:end] for start, end in itertools.pairwise(bounds))
