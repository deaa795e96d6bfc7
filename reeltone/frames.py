"""DataFrame helpers, including the only code path that collects lookup data to the driver."""

import functools
import json
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Transform = Callable[[DataFrame], DataFrame]


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process's memory exceeds its size limit."""


def collect_if_small(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).toArrow()
    return rows if len(rows) <= limit else None


def collect_or_raise(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raise ``TooLargeError`` rather than truncate if it exceeds ``limit`` rows."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union one or more DataFrames by column name, optionally filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``, preserving order."""
    return [name for name in df.columns if name not in excluded]


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of ``df``, made nullable, with the fields in ``fields_ddl`` appended."""
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(fields_ddl)])
