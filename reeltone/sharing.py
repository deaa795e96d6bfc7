"""Helpers for distributing models and training state to tasks by closure, broadcast or file, depending on size."""

import functools
import pickle
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from reeltone import storage

# Maximum serialized sizes for inlining a value in the task closure and for broadcasting it.
INLINE_BYTES = 2**19
BROADCAST_BYTES = 2**27

_LONG_LIVED_INLINE_BYTES = 2**14


class SharedValue(NamedTuple):
    """Handle to a shared value. Tasks call ``get``; the owner calls ``release`` once no task needs it."""

    get: Callable[[], Any]
    release: Callable[[], None]
    n_bytes: int


def share(spark: SparkSession, value: Any, lasting: bool = False) -> SharedValue:
    """Share a value with tasks. Values too large to broadcast use shared scratch space instead of executor heap.

    Set ``lasting`` for values that stay in the lineage of cached rows. The driver retains a copy of that lineage
    for every pass over them until garbage collection, so these values are inlined only when very small.
    """
    payload = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    if len(payload) <= (
        min(INLINE_BYTES, _LONG_LIVED_INLINE_BYTES) if lasting else INLINE_BYTES
    ):
        return SharedValue(
            functools.partial(pickle.loads, payload), lambda: None, len(payload)
        )
    if len(payload) <= BROADCAST_BYTES:
        broadcast = spark.sparkContext.broadcast(payload)
        return SharedValue(
            lambda: pickle.loads(broadcast.value), broadcast.destroy, len(payload)
        )
    uri = storage.as_uri(spark, storage.scratch_path(spark, "shared"))
    fs, path = storage.resolve_arrow_file_system(uri)
    with fs.open_output_stream(path) as file:
        file.write(payload)
    return SharedValue(
        lambda: pickle.loads(storage.read_in_task(uri)),
        lambda: fs.delete_file(path),
        len(payload),
    )


class Stored(NamedTuple):
    """Reference to a value written by one task for later tasks to read. Only its URI passes through the driver."""

    uri: str

    @classmethod
    def of(cls, value: Any, folder: str) -> "Stored":
        """Pickle ``value`` to a unique file in a ``storage.temporary_folder``, so task retries are safe."""
        uri = f"{folder}/{uuid.uuid4().hex}"
        fs, path = storage.resolve_arrow_file_system(uri)
        with fs.open_output_stream(path) as file:
            file.write(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
        return cls(uri)

    def get(self) -> Any:
        return pickle.loads(storage.read_in_task(self.uri))
