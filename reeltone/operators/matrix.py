"""Sparse matrix operations.

A matrix is a DataFrame of cells in coordinate (COO) format: ``row_id``, ``weight``, and one or more key
columns that identify the matrix column, such as ``col_id`` or ``fit_mode, sliding_window, col_id``. Missing
cells are implicit zeros. Where whole rows are needed, a row's cells are packed into one ``SPARSE_ROW`` array.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from reeltone.frames import (
    as_tuples,
    collect_or_raise,
    columns_except,
    nested_literal,
    union_all,
)
from reeltone.operators.joins import join_lookup
from reeltone.operators.ordering import number_rows, with_exclusive_cumsum
from reeltone.schema import MATRIX_KEY, SPARSE_ROW

MAX_MATRICES = 1_000
# Target number of entries aggregated per task; each entry takes a few hundred bytes of memory.
ENTRIES_PER_TASK = 2**19


def column_key(cells: DataFrame) -> list[str]:
    return columns_except(cells, "row_id", "weight")


def _estimate_task_count(entries: DataFrame) -> int | None:
    """Return the number of tasks to spread the entries across, or None if one task is enough."""
    n_tasks = math.ceil(entries.count() / ENTRIES_PER_TASK)
    return (
        max(n_tasks, entries.sparkSession.sparkContext.defaultParallelism)
        if n_tasks > 1
        else None
    )


def sum_entries(entries: DataFrame, key: Sequence[str] = ("row_id",)) -> DataFrame:
    """Sum duplicate entries for the same cell.

    Duplicates are rare, so map-side aggregation would not help. Entries are repartitioned by the row ``key``,
    and that partitioning is reused to join or pack the rows. The entries are counted first to choose the partition
    count, since Spark would use their compressed size, which is a small fraction of their in-memory size.
    """
    n_tasks = _estimate_task_count(entries)
    partitioned = (
        entries.repartition(n_tasks, *key) if n_tasks else entries.repartition(*key)
    )
    return partitioned.groupBy(*columns_except(entries, "weight")).agg(
        F.sum("weight").alias("weight")
    )


def is_matrix(fit_mode: str, sliding_window: int) -> Column:
    return (col("fit_mode") == fit_mode) & (col("sliding_window") == sliding_window)


def filter_matrix(entries: DataFrame, fit_mode: str, sliding_window: int) -> DataFrame:
    """Return the cells of the TW-IDF matrix for the given ``fit_mode`` and ``sliding_window``."""
    return sum_entries(
        entries.where(is_matrix(fit_mode, sliding_window)).drop(*MATRIX_KEY)
    )


def matrix_names(entries: DataFrame) -> list[tuple[str, int]]:
    """Return the distinct ``fit_mode, sliding_window`` pairs in ``entries``, sorted."""
    return sorted(
        as_tuples(
            collect_or_raise(
                entries.select(*MATRIX_KEY).distinct(), MAX_MATRICES, "matrices"
            )
        )
    )


def dense_to_cells(
    rows: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Convert the non-zero values in ``value_cols`` to cells; ``col_id`` is the index into ``value_cols``."""
    values = expr(f"CAST(array({', '.join(value_cols)}) AS array<double>)")
    cells = rows.select(*id_cols, posexplode(values).alias("col_id", "weight"))
    return cells.where(col("weight") != 0).withColumn(
        "col_id", col("col_id").cast("bigint")
    )


def dense_to_sparse_row(value_cols: Sequence[str], offset: int = 0) -> Column:
    """Pack the non-zero values in ``value_cols`` into a sparse row, with ``col_id`` starting at ``offset``."""
    cells = ", ".join(
        f"({col_id}L, CAST({name} AS double))"
        for col_id, name in enumerate(value_cols, offset)
    )
    return expr(
        f"filter(CAST(array({cells}) AS {SPARSE_ROW}), cell -> cell.weight != 0)"
    )


def explode_sparse_row(rows: DataFrame, name: str = "cells") -> DataFrame:
    """Explode the sparse row column ``name`` into one ``col_id, weight`` row per cell."""
    return rows.select(*columns_except(rows, name), inline(name))


def with_sparse_rows(
    rows: DataFrame,
    cells: DataFrame,
    filters: Mapping[str, Column],
    key: Sequence[str] = ("row_id",),
    summed: bool = False,
) -> DataFrame:
    """Add one sparse row column to ``rows`` per named condition in ``filters``, holding the matching ``cells``.

    Array length is bounded by the matrix width. Map-side aggregation would not shrink the arrays, so the cells are
    shuffled first and collected once. Set ``summed`` to skip the shuffle for cells straight from ``sum_entries``.
    """
    cell = struct("col_id", "weight")
    arrays = (
        sort_array(collect_list(when(condition, cell))).alias(name)
        for name, condition in filters.items()
    )
    packed = (cells if summed else cells.repartition(*key)).groupBy(*key).agg(*arrays)
    joined = rows.join(packed.hint("merge"), list(key), "left")
    return joined.withColumns({name: coalesce(name, array()) for name in filters})


def with_sparse_row(
    rows: DataFrame,
    cells: DataFrame,
    name: str,
    key: Sequence[str] = ("row_id",),
    summed: bool = False,
) -> DataFrame:
    """Add the sparse row column ``name`` to ``rows``, holding all of each row's ``cells``."""
    return with_sparse_rows(rows, cells, {name: lit(True)}, key, summed)


def keep_columns(cells: DataFrame, column_lookup: DataFrame, *values: str) -> DataFrame:
    """Filter cells to the matrix columns in the materialized ``column_lookup`` and join ``values`` from it."""
    return join_lookup(cells, column_lookup, column_key(cells), values, uses="n_cells")


def with_split(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each cell's ``split_name``, dropping cells whose ``row_id`` is not in ``rows``."""
    return cells.join(rows.select("row_id", "split_name"), "row_id")


def hstack_matrices(
    blocks: Mapping[str, DataFrame], empty_columns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stack matrices horizontally, indexing their columns by block order and then by ``col_id``.

    ``empty_columns`` lists the ``block, col_id`` of columns that get a position even if they have no cells.
    Returns the cells and the columns, both with ``block`` and ``position``.
    """
    cells = union_all(
        block.withColumn("block", lit(name)) for name, block in blocks.items()
    )
    columns = (
        cells.select("block", "col_id")
        .unionByName(empty_columns)
        .groupBy("block", "col_id")
        .agg(count("*").alias("n_cells"))
        .withColumn("block_no", array_position(lit(list(blocks)), col("block")))
    )
    numbered = number_rows(columns, ["block_no", "col_id"], "position")
    return keep_columns(cells, numbered, "position"), numbered


def compress_rows(
    entries: DataFrame, rows: DataFrame, names: Sequence[tuple[str, int]]
) -> DataFrame:
    """Encode each of ``rows`` in each named TW-IDF matrix as sorted ``col_ids`` and matching ``weights``.

    ``row_start`` is the CSR row pointer: the number of cells in the preceding rows of the same matrix.
    """
    is_nonzero = col("weight") != 0
    key = [*MATRIX_KEY, "row_id"]
    cells = sum_entries(entries.where(is_nonzero), key).where(is_nonzero)
    matrices = nested_literal(
        [dict(zip(MATRIX_KEY, name)) for name in names],
        "array<struct<fit_mode:string,sliding_window:int>>",
    )
    packed = with_sparse_row(
        rows.select("*", inline(matrices)), cells, "cells", key, summed=True
    )
    compressed = packed.withColumns(
        {"col_ids": col("cells.col_id"), "weights": col("cells.weight")}
    )
    n_ranges = _estimate_task_count(entries)
    return with_exclusive_cumsum(
        compressed.drop("cells"),
        ["row_id"],
        size("col_ids"),
        "row_start",
        MATRIX_KEY,
        n_ranges,
    )


def expand_rows(compressed: DataFrame) -> DataFrame:
    """Explode the output of ``compress_rows`` back into cells."""
    cells = inline(arrays_zip("col_ids", "weights")).alias("col_id", "weight")
    return compressed.select("row_id", *MATRIX_KEY, cells)
