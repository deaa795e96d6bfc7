"""Iterative passes over the training rows.

Rows stay on the executors; only the model, aggregates and bounded samples are transferred.
A fit can take hundreds of passes, each of which aggregates partitions into arrays and sums them with a
tree reduce. As in Spark's own estimators, passes run on a cached RDD, which costs a third as much as
planning a query per pass.
"""

import functools
import gc
import math
import pickle
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from reeltone import storage
from reeltone.models.blocks import Block
from reeltone.sharing import share
from reeltone.worker_memory import release_memory_after

# Maximum number of fits holding state at once, regardless of how many threads submit them.
MAX_CONCURRENT_FITS = 12
# Checkpoint the blocks after this many updates to truncate their lineage.
UPDATES_PER_CHECKPOINT = 32

# Maximum number of partial sums merged by one process; lowered if their total size would exceed the byte limit.
_MAX_FAN_IN = 16
_MAX_SUMMED_BYTES = 2**26

_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)

Sums = tuple[np.ndarray | float, ...]
Prepare = Callable[[Block], Any]


class ExecutorReducer(NamedTuple):
    """Specifies how to reduce and finalise sums on the executors without collecting them to the driver.

    ``split(i, sums)`` splits the sums for matrix i into ``(key, sums)`` pairs, with keys from 0 to ``n_keys`` - 1.
    A task then reduces each key's sums and calls ``finish(key, total)``.
    """

    n_keys: int
    split: Callable[[int, Sums], Iterable[tuple[int, Sums]]]
    finish: Callable[[int, Sums], Any]


def _add(left: Sums, right: Sums) -> Sums:
    return tuple(
        _add(a, b) if isinstance(a, tuple) else a + b for a, b in zip(left, right)
    )


def _sum_blocks(
    blocks: list, steps: Mapping[int, Callable[[Any], Sums]]
) -> tuple[Sums, ...]:
    return tuple(step(blocks[matrix]) for matrix, step in steps.items())


def _sum_adjacent_parts(parts: RDD, n_keys: int, fan_in: int, n_tasks: int) -> RDD:
    """Sum each key's ``(key, index, sums)`` records in groups of ``fan_in``, in index order for determinism."""

    def merge(records: Iterator[tuple[int, tuple]]) -> Iterator[tuple]:
        groups = defaultdict(dict)
        for group, (_, index, sums) in records:
            groups[group][index] = sums
        while groups:
            group, partials = groups.popitem()
            yield group % n_keys, group // n_keys, functools.reduce(
                _add, map(partials.pop, sorted(partials))
            )

    return (
        parts.keyBy(lambda part: part[1] // fan_in * n_keys + part[0])
        .partitionBy(n_tasks, int)
        .mapPartitions(merge)
    )


@functools.cache
def _freeze_worker_gc() -> None:
    """Freeze existing objects so the Python worker's garbage collection after each task skips imported modules."""
    gc.freeze()


def deal_in_bulk(pairs: RDD, n_shards: int) -> RDD:
    """Partition by shard. Fastest for small records; a Python worker buffers up to a thousand before emitting any."""
    return pairs.partitionBy(n_shards, int)


def deal_one_by_one(pairs: RDD, n_shards: int) -> RDD:
    """Partition large records by shard through a DataFrame, so Spark buffers them and can spill to disk."""
    pickled = pairs.map(
        lambda pair: (pair[0], pickle.dumps(pair[1], pickle.HIGHEST_PROTOCOL))
    )
    df = SparkSession.active().createDataFrame(
        pickled, "shard int, part binary", verifySchema=False
    )
    return df.repartitionById(n_shards, "shard").rdd.map(
        lambda row: (row.shard, pickle.loads(row.part))
    )


class Passes:
    """Runs passes over prepared blocks. All executor state can be recomputed, so any task can be retried."""

    def __init__(self, spark: SparkSession, blocks: RDD, n_columns: int):
        self.spark = spark
        self.blocks = blocks
        self.n_columns = n_columns
        self.n_partitions = blocks.getNumPartitions()
        self._updated: list[RDD] = []
        self._releases: list[Callable[[], None]] = []

    def advance(self, update: Callable[[Any, Any], Any], state: Any = None) -> None:
        """Replace each block with the cached result of ``update(block, state)`` for subsequent passes."""
        get_state, release, _ = share(self.spark, state, lasting=True)
        self._releases.append(release)
        updated = self._map(
            lambda blocks, value: (update(block, value) for block in blocks), get_state
        )
        self.blocks = updated.persist(StorageLevel.MEMORY_AND_DISK)
        self._updated.append(self.blocks)
        if len(self._updated) % UPDATES_PER_CHECKPOINT == 0:
            storage.checkpoint(self.spark, self.blocks)
        for stale in self._updated[-3:-2]:
            stale.unpersist()

    def close(self) -> None:
        """Unpersist the updated blocks and release the shared state needed to recompute them."""
        for updated in self._updated[-2:]:
            updated.unpersist()
        while self._releases:
            self._releases.pop()()

    def sum(self, per_block: Callable[[Any, Any], Sums], state: Any = None) -> Sums:
        """Return the element-wise sum of ``per_block(block, state)`` over all blocks."""

        def sum_partition(blocks: Iterator, value: Any) -> Iterator[Sums]:
            results = (per_block(block, value) for block in blocks)
            for first in results:
                yield functools.reduce(_add, results, first)

        return self._reduce(sum_partition, state)

    def sum_each(
        self,
        steps: Mapping[int, Callable[[Any], Sums]],
        reducer: ExecutorReducer | None = None,
    ) -> list:
        """Sum ``steps[i]`` over matrix i, where each RDD element is a list with one block per matrix.

        If ``reducer`` is given, return its finalised result for each key instead.
        """
        return (
            self._finish_in_tasks(steps, reducer)
            if reducer
            else list(self.sum(_sum_blocks, steps))
        )

    def sum_partitions(
        self, per_partition: Callable[[Iterable, Any], Sums], state: Any
    ) -> Sums:
        """Sum ``per_partition(blocks, state)`` over partitions, for methods that learn incrementally across blocks."""
        return self._reduce(lambda blocks, value: [per_partition(blocks, value)], state)

    def shuffle(
        self,
        map_fn: Callable,
        reduce_fn: Callable,
        state: Any,
        n_shards: int,
        action: Callable = RDD.collect,
        deal: Callable[[RDD, int], RDD] = deal_in_bulk,
    ):
        """Run a sharded map-reduce for work too large for one process. ``map_fn(blocks, state)`` yields
        ``(shard, part)`` pairs, ``reduce_fn(pairs, state)`` processes each shard, and ``action`` receives the
        resulting RDD. The shuffle files are removed when ``action`` returns.
        """
        get_state, release, _ = share(self.spark, state)
        try:
            pairs = deal(self._map(map_fn, get_state), n_shards)
            result = action(
                pairs.mapPartitions(
                    lambda records: release_memory_after(
                        reduce_fn(records, get_state())
                    )
                )
            )
            pairs.cleanShuffleDependencies()
            return result
        finally:
            release()

    def drive(self, fit: Callable[["Passes | _PassesInTask"], Any]) -> Any:
        """Run ``fit(passes)``. With a single partition, run it inside the task to avoid a round trip per pass."""
        if self.n_partitions > 1:
            return fit(self)
        return self.sum_partitions(
            lambda blocks, fit_fn: (fit_fn(_TaskLocalPasses(list(blocks))),), fit
        )[0]

    def _finish_in_tasks(
        self, steps: Mapping[int, Callable[[Any], Sums]], reducer: ExecutorReducer
    ) -> list:
        get_state, release, _ = share(self.spark, (steps, reducer))

        def emit_partial_sums(partition_id: int, blocks: Iterator) -> Iterator[tuple]:
            _freeze_worker_gc()
            task_steps, (_, split, _) = get_state()
            results = (
                _sum_blocks(matrix_blocks, task_steps) for matrix_blocks in blocks
            )
            for first in results:
                for matrix, sums in zip(
                    task_steps, functools.reduce(_add, results, first)
                ):
                    yield from (
                        (key, partition_id, part) for key, part in split(matrix, sums)
                    )

        def finalise(totals: Iterator[tuple]) -> Iterator[tuple]:
            finish = get_state()[1].finish
            return ((key, finish(key, total)) for key, _, total in totals)

        n_keys = reducer.n_keys
        n_partials = self.n_partitions
        fan_in = self._fan_in(0)
        try:
            partials = self.blocks.mapPartitionsWithIndex(emit_partial_sums)
            while n_partials > 1:
                n_tasks = max(n_partials, self.spark.sparkContext.defaultParallelism)
                n_partials = math.ceil(n_partials / fan_in)
                partials = _sum_adjacent_parts(
                    partials, n_keys, fan_in, min(n_tasks, n_keys * n_partials)
                )
            finalised = partials.mapPartitions(finalise)
            results_by_key = finalised.collectAsMap()
            finalised.cleanShuffleDependencies()
            return [results_by_key[key] for key in range(n_keys)]
        finally:
            release()

    def _fan_in(self, state_bytes: int) -> int:
        """Choose the fan-in, assuming sums are about as large as the weights and hold at least one value per column."""
        return min(
            max(_MAX_SUMMED_BYTES // max(state_bytes, 8 * self.n_columns, 1), 2),
            _MAX_FAN_IN,
        )

    def _reduce(self, per_partition: Callable, state: Any) -> Sums:
        get_state, release, state_bytes = share(self.spark, state)
        depth = max(
            math.ceil(math.log(self.n_partitions, self._fan_in(state_bytes))), 1
        )
        try:
            return self._map(per_partition, get_state).treeReduce(_add, depth)
        finally:
            release()

    def _map(self, per_partition: Callable, get_state: Callable[[], Any]) -> RDD:
        def map_partition(blocks: Iterator) -> Iterable:
            _freeze_worker_gc()
            return per_partition(blocks, get_state())

        return self.blocks.mapPartitions(map_partition)


class _TaskLocalPasses:
    def __init__(self, blocks: list):
        self._blocks = blocks

    def advance(self, update: Callable[[Any, Any], Any], state: Any = None) -> None:
        self._blocks = [update(block, state) for block in self._blocks]

    def sum_each(
        self,
        steps: Mapping[int, Callable[[Any], Sums]],
        reducer: ExecutorReducer | None = None,
    ) -> list:
        totals = functools.reduce(
            _add, (_sum_blocks(matrix_blocks, steps) for matrix_blocks in self._blocks)
        )
        if not reducer:
            return list(totals)
        sums_by_key = dict(
            pair
            for matrix, sums in zip(steps, totals)
            for pair in reducer.split(matrix, sums)
        )
        return [reducer.finish(key, sums_by_key[key]) for key in range(reducer.n_keys)]


class TrainingRows:
    """A dataset's training rows, cached on the executors in each representation requested by a running fit.

    Concurrent fits share the cached RDDs. Lost partitions are recomputed from the
    stored examples.
    """

    def __init__(self, spark: SparkSession, read: Callable[[], RDD], n_columns: int):
        self._spark, self._n_columns = spark, n_columns
        self._read = functools.cache(read)
        self._cached: dict[Prepare | None, RDD] = {}
        self._users = 0
        self._lock = threading.Lock()

    @functools.cached_property
    def in_lists(self) -> "TrainingRows":
        """A view that wraps each block in a single-element list, reusing the same shuffle output."""

        def read() -> RDD:
            with self._lock:
                return self._read().map(lambda block: [block])

        return TrainingRows(self._spark, read, self._n_columns)

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Keep cached RDDs persisted until the last ``kept`` context exits."""
        with self._lock:
            self._users += 1
        try:
            yield
        finally:
            with self._lock:
                self._users -= 1
                while self._cached and not self._users:
                    self._cached.popitem()[1].unpersist()

    @contextmanager
    def passes(self, prepare: Prepare | None = None) -> Iterator[Passes]:
        """Yield a ``Passes`` over ``prepare(block)``, or over the raw blocks by default. Must not be nested."""
        with _fit_semaphore, self.kept():
            with self._lock:
                blocks = self._form(prepare)
            with closing(Passes(self._spark, blocks, self._n_columns)) as passes:
                yield passes

    def sum(self, per_block: Callable[[Block, Any], Sums], state: Any = None) -> Sums:
        """Sum ``per_block(block, state)`` in a single pass over the raw blocks."""
        with self.passes() as passes:
            return passes.sum(per_block, state)

    def _form(self, prepare: Prepare | None) -> RDD:
        if prepare not in self._cached:
            blocks = self._form(None).map(prepare) if prepare else self._read()
            self._cached[prepare] = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self._cached[prepare]
