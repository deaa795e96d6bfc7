"""Model inputs with indexed columns, prepared for block-wise training and scoring."""

import functools
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema

from reeltone.frames import union_all, extend_schema
from reeltone.models.blocks import Block, batch_by_cost, run_starts
from reeltone.models.features import ROW_COLUMNS, CellTable, Examples, Features
from reeltone.models.numbering import ColumnList, index_columns
from reeltone.models.passes import TrainingRows
from reeltone.operators.splits import FOLD_COLUMNS, FOLD_COUNTS
from reeltone.session import ship_package
from reeltone.sharing import share
from reeltone.worker_memory import release_unused_memory, release_memory_after

# A pass uses as many cores as can each get at least this many rows. The minimum scales with the block size.
MIN_ROWS_PER_TASK = 2**11

_MAX_ROWS_PER_TASK = 200_000
_ROWS_PER_BLOCK = 2**13
# If rows average more cells than this, blocks hold proportionally fewer rows.
_CELLS_PER_ROW = 2**7
# A forest is read once per block scored, so use large blocks to amortize the cost.
_SCORING_BATCH_ROWS = 2**16
_SCORED_CELLS = 2**21
# Number of cells converted to a block at a time. Temporary arrays take about 100 bytes per cell.
_CONVERTED_CELLS = 2**17

# Called once per task to get the function that converts an Arrow batch to a block.
_ReaderFactory = Callable[[], Callable[[pa.RecordBatch], Block]]


@dataclass(frozen=True)
class Dataset:
    """Indexed model inputs. ``columns`` maps each ``column`` (0 to ``n_columns`` - 1) to its ``matrix, col_id``."""

    features: Features
    columns: DataFrame
    n_columns: int
    _training_table: DataFrame
    _table: DataFrame
    _get_reader: _ReaderFactory
    _dealt: dict[int | None, TrainingRows] = field(default_factory=dict)

    @classmethod
    def of(cls, features: Features) -> "Dataset":
        spark = features.columns.sparkSession
        ship_package(spark)
        columns_df, n_columns, rows_df, column_list = index_columns(features)
        get_reader = share(
            spark,
            functools.partial(_batch_to_block, column_list, n_columns),
            lasting=True,
        ).get
        training_df = rows_df.where("trains").drop("trains", "split_name")
        return cls(
            features,
            columns_df,
            n_columns,
            training_df,
            rows_df.drop("trains", *FOLD_COLUMNS),
            get_reader,
        )

    @property
    def training(self) -> TrainingRows:
        return self.training_in(None)

    def training_in(self, n_parts: int | None) -> TrainingRows:
        """Return the training rows in ``n_parts`` partitions with the same contents and order on any cluster."""

        def read_blocks() -> RDD:
            return _training_blocks([self], _ROWS_PER_BLOCK, n_parts).map(
                operator.itemgetter(0)
            )

        return self._dealt.setdefault(
            n_parts, TrainingRows(self.spark, read_blocks, self.n_columns)
        )

    @property
    def spark(self) -> SparkSession:
        return self._table.sparkSession

    @property
    def examples(self) -> Examples:
        return self.features.examples

    @functools.cached_property
    def _n_training_cells(self) -> int:
        """The number of stored cells in the training rows, including those in unselected columns."""
        sizes = (
            F.sum(array_size(name))
            for name in self._training_table.columns
            if name.startswith("matrix_")
        )
        return sum(filter(None, self._training_table.agg(*sizes).first()))

    def as_cells(self) -> CellTable:
        return self.features.as_cells()

    def where(self, condition: Column) -> "Dataset":
        """Return a copy that scores only the matching rows. The filter is pushed down to the stored examples."""
        filtered_examples = replace(
            self.examples, rows=self.examples.rows.where(condition)
        )
        return replace(
            self,
            features=self.features.of(filtered_examples),
            _table=self._table.where(condition),
        )

    def score(
        self,
        scorer: Callable[[Block], Iterable[dict]],
        fields: str,
        passthrough_cols: tuple = ROW_COLUMNS,
        large_blocks: bool = False,
    ) -> DataFrame:
        """Score each block, returning ``passthrough_cols`` and ``fields``. Each ``scorer`` dict must fill ``fields``."""
        get_scorer = share(self.spark, scorer).get
        get_reader = self._get_reader

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            score_block, to_block = get_scorer(), get_reader()
            pairs = (
                (chunk.select(passthrough_cols), to_block(chunk))
                for batch in batches
                for chunk in _slices(batch)
            )
            for rows, block in release_memory_after(
                _coalesce_blocks(pairs) if large_blocks else pairs
            ):
                for scores in score_block(block):
                    yield pa.record_batch(
                        {name: rows[name] for name in passthrough_cols} | scores
                    )
                del block  # Free the block and its indexes before building the next one.

        return self._table.mapInArrow(
            score_batches, extend_schema(self._table.select(*passthrough_cols), fields)
        )


def combine_training_rows(
    datasets: Sequence[Dataset], block_rows: int = _ROWS_PER_BLOCK
) -> TrainingRows:
    """Combine the datasets' training rows for shared passes. Each element is a list with one block per dataset."""
    if len(datasets) == 1 and block_rows == _ROWS_PER_BLOCK:
        return datasets[0].training.in_lists
    read_blocks = functools.partial(_training_blocks, datasets, block_rows, None)
    return TrainingRows(
        datasets[0].spark, read_blocks, sum(ds.n_columns for ds in datasets)
    )


def _training_blocks(
    datasets: Sequence[Dataset], block_rows: int, n_tasks: int | None
) -> RDD:
    """Hash rows into blocks by row ID and partition the blocks by block number, in a single shuffle.

    Learners that set ``n_tasks`` are sensitive to row order, so their blocks are sized by row count alone.
    """
    sc = datasets[0].spark.sparkContext
    readers = [(ds._training_table.columns, ds._get_reader) for ds in datasets]
    rows_df = union_all(
        (
            ds._training_table.withColumn("member", lit(i))
            for i, ds in enumerate(datasets)
        ),
        True,
    )

    def read_blocks(table: pa.Table) -> list[Block]:
        parts = (
            table.filter(pc.equal(table["member"], i)).sort_by("row_id")
            for i in range(len(readers))
        )
        blocks = []
        for part, (names, get_reader) in zip(parts, readers):
            batch = pa.record_batch(
                {name: part[name].combine_chunks() for name in names}
            )
            blocks.append(Block.stacked(list(map(get_reader(), _slices(batch)))))
        return blocks

    def serialize(table: pa.Table) -> pa.Table:
        serialized = pa.table(
            {"blocks": [pickle.dumps(read_blocks(table), pickle.HIGHEST_PROTOCOL)]}
        )
        release_unused_memory()
        return serialized

    n_rows = max(ds.examples.n_training for ds in datasets)
    if (
        not n_rows
    ):  # Emit one empty block so that aggregates still have the right shape.
        return sc.parallelize(
            [read_blocks(to_arrow_schema(rows_df.schema).empty_table())], 1
        )
    parallelism = min(
        math.ceil(n_rows * _ROWS_PER_BLOCK / block_rows / MIN_ROWS_PER_TASK),
        sc.defaultParallelism,
    )
    workload = (
        n_rows
        if n_tasks
        else max(n_rows, sum(ds._n_training_cells for ds in datasets) // _CELLS_PER_ROW)
    )
    n_tasks = n_tasks or max(parallelism, workload // _MAX_ROWS_PER_TASK)
    n_blocks = n_tasks * math.ceil(workload / n_tasks / block_rows)
    df = rows_df.withColumn(
        "block_no", pmod(F.hash("row_id"), n_blocks)
    ).repartitionById(n_tasks, "block_no")
    return (
        df.groupBy("block_no")
        .applyInArrow(serialize, "blocks binary")
        .rdd.map(lambda row: pickle.loads(row.blocks))
    )


def _slices(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into one or more slices of whole rows with about ``_CONVERTED_CELLS`` cells each."""
    matrices = (
        batch[name] for name in batch.schema.names if name.startswith("matrix_")
    )
    n_cells = sum(matrix.value_lengths().fill_null(0).to_numpy() for matrix in matrices)
    chunks = batch_by_cost(np.arange(len(batch)), n_cells, _CONVERTED_CELLS)
    return [batch.slice(rows[0], len(rows)) for rows in chunks] or [batch]


def _coalesce_blocks(
    pairs: Iterator[tuple[pa.RecordBatch, Block]],
) -> Iterator[tuple[pa.RecordBatch, Block]]:
    batches, blocks = [], []

    def flush() -> tuple[pa.RecordBatch, Block]:
        merged = pa.concat_batches(batches), Block.stacked(blocks)
        del batches[:], blocks[:]
        release_unused_memory()
        return merged

    for batch, block in pairs:
        batches.append(batch)
        blocks.append(block)
        if (
            sum(map(len, blocks)) >= _SCORING_BATCH_ROWS
            or sum(len(b.values) for b in blocks) >= _SCORED_CELLS
        ):
            yield flush()
    if blocks:
        yield flush()


def _batch_to_block(
    listed: ColumnList | None, width: int, batch: pa.RecordBatch
) -> Block:
    """Select, reindex and scale a batch's cells, summing duplicate entries and dropping zeros."""
    names, keys, weights = batch.schema.names, [], []
    for matrix_index, matrix in enumerate(
        batch[name] for name in names if name.startswith("matrix_")
    ):
        col_ids, values = matrix.flatten().flatten()
        columns = listed.places(matrix_index, col_ids) if listed else col_ids.to_numpy()
        is_selected = (columns >= 0) & (values.to_numpy() != 0)
        keys.append(
            (matrix.value_parent_indices().to_numpy() * width + columns)[is_selected]
        )
        weights.append(values.to_numpy()[is_selected])
    keys = np.concatenate(keys)
    weights = np.concatenate(weights)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    rows, columns = np.divmod(keys[order[starts]], width)
    values = np.add.reduceat(weights[order], starts) / (
        listed.divisors[columns] if listed else 1
    )
    rows, columns, values = (array[values != 0] for array in (rows, columns, values))
    return Block(
        row_ids=batch["row_id"].to_numpy(),
        signs=2.0 * batch["label"].fill_null(0).to_numpy() - 1,
        folds={
            k: batch[name].to_numpy()
            for k, name in zip(FOLD_COUNTS, FOLD_COLUMNS)
            if name in names
        },
        rows=rows.astype(np.int32),
        columns=columns.astype(np.int32),
        values=values,
        n_columns=width,
    )
