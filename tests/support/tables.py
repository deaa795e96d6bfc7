"""Helpers for reading and writing small Parquet tables without Spark, and for comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reeltone.schema import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the schema of the input table ``name``."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLES[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_source(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` and return its path. Tables omitted from ``rows`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_records(path: str | Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_lines(folder: str | Path) -> list[str]:
    """Read the lines of a text output in part-file order."""
    content = b"".join(
        part.read_bytes() for part in sorted(Path(folder).glob("part-*"))
    )
    return content.decode().split("\n")[:-1]


def run_sql(source: str, sql: str, tables: Iterable[str] = TABLES) -> pa.Table:
    with duckdb.connect() as conn:
        for name in tables:
            conn.register(name, pq.read_table(f"{source}/{name}.parquet"))
        return conn.sql(sql).to_arrow_table()


def _to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result),
        key=lambda row: [str(x) for x in row if not isinstance(x, float | list)],
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order, with a 1e-9 tolerance for floats."""
    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"found {row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
