"""Assign each column of a model's matrices an index into the model's weights.

Indices follow the order of ``matrix, col_id``. For up to ``MAX_LISTED_COLUMNS`` columns, tasks use a shared
lookup table. Cells of wider inputs get their indices from a join instead, with the same result.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from reeltone.frames import collect_if_small
from reeltone.models.features import COLUMN_KEY, Features
from reeltone.operators.joins import join_lookup
from reeltone.operators.matrix import with_sparse_row
from reeltone.operators.ordering import number_rows
from reeltone.storage import materialize

MAX_LISTED_COLUMNS = 2**21


@dataclass(frozen=True)
class ColumnList:
    """Maps index i to column ``col_ids[i]`` of matrix ``matrices[i]``, sorted by matrix and then column ID."""

    matrices: np.ndarray
    col_ids: np.ndarray
    divisors: np.ndarray

    def places(self, matrix: int, col_ids: pa.Array) -> np.ndarray:
        """Return the indices of a matrix's columns, with -1 for columns the model does not use."""
        start, end = np.searchsorted(self.matrices, [matrix, matrix + 1])
        return (
            pc.add(pc.index_in(col_ids, pa.array(self.col_ids[start:end])), start)
            .fill_null(-1)
            .to_numpy()
        )


class ColumnIndex(NamedTuple):
    """``columns`` holds each column's index in ``column``; ``rows`` holds the sparse rows in ``matrix_0`` and so on.

    If ``listed`` is None, there is a single matrix whose cells are already indexed and scaled.
    """

    columns: DataFrame
    n_columns: int
    rows: DataFrame
    listed: ColumnList | None


def index_columns(features: Features) -> ColumnIndex:
    examples = features.examples
    collected = collect_if_small(
        features.columns.select(*COLUMN_KEY, "divisor"), MAX_LISTED_COLUMNS
    )
    if collected is not None:
        sorted_table = collected.sort_by([(name, "ascending") for name in COLUMN_KEY])
        matrices = (
            matrix.alias(f"matrix_{index}")
            for index, matrix in enumerate(features.sparse_rows())
        )
        return ColumnIndex(
            features.columns.withColumn(
                "column", row_number().over(Window.orderBy(*COLUMN_KEY)) - 1
            ),
            len(collected),
            examples.rows.select(*examples.described_by, *matrices),
            ColumnList(*(column.to_numpy() for column in sorted_table.columns)),
        )
    columns = number_rows(materialize(features.columns), COLUMN_KEY, "column")
    indexed_cells = join_lookup(
        features.cells("row_id"),
        columns,
        COLUMN_KEY,
        ["column", "divisor"],
        uses="n_cells",
    )
    cells = indexed_cells.selectExpr(
        "row_id", "column AS col_id", "weight / divisor AS weight"
    )
    rows = with_sparse_row(
        examples.rows.select(*examples.described_by), cells, "matrix_0"
    )
    return ColumnIndex(columns, columns.count(), materialize(rows), None)
