"""Helpers for processing Arrow batches in bounded memory and viewing their strings as flat NumPy arrays.

Variable-length sequences are stored as one flat ``content`` array plus an offsets array, ``bounds``: sequence i is
``content[bounds[i] : bounds[i + 1]]``.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone.session import ship_package

# Bytes of text per vectorised step. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap Arrow batches at about two chunks, unless a limit is already set.

    Spark's default is 64 MB, and the executor and its Python worker each hold multiple copies of a batch.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Mapping]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches and cast the name-to-column mappings it yields to ``schema_ddl``."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Mapping],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows, each with about ``CHUNK_BYTES`` of data in ``payload_col``."""

    def process_chunks(batches: Batches) -> Iterator[Mapping]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in chunk_ranges(batch[payload_col])
        )

    return map_batches(df, process_chunks, schema_ddl)


def chunk_ranges(values: pa.Array, n_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split ``values`` into chunks of about ``n_bytes``, keeping each string intact."""
    offsets = lengths_to_bounds(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in itertools.pairwise(
            [*run_starts(offsets // n_bytes).tolist(), len(values)]
        )
    ]


def align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Yield each batch with its group bounds."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_codes = [
            rows[key].dictionary_encode("encode").indices.to_numpy() for key in keys
        ]
        group_starts = np.unique(
            np.concatenate([run_starts(column) for column in key_codes])
        )
        pending = [rows[group_starts[-1] :]]
        if len(group_starts) > 1:
            yield rows[: group_starts[-1]], group_starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def flatten(
    values: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's content, and its bounds. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return content, (bounds - bounds[0]) // content.itemsize


def as_binary(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``content`` and ``bounds``. This is the inverse of ``flatten``."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * content.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(content)]
    )


def as_lists(content: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), content)


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each content element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def places(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each content element within its sequence."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts, lengths) + places(lengths_to_bounds(lengths))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
