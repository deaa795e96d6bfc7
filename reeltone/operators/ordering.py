"""Distributed row numbering, cumulative sums and top-k selection for tables too large to sort in one task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reeltone.frames import as_tuples, collect_or_raise, small_frame
from reeltone.storage import TASK_BYTES, is_smaller_than, materialize

Order = Sequence[Column | str]

# Maximum number of (group, range partition) subtotals collected to the driver.
MAX_RANGES = 1_000_000

_QUANTILE_ERROR = 0.001


def _with_range_totals(
    partitioned: DataFrame, group_by: Sequence[str], value: Column, start: Column
) -> DataFrame:
    """Add the group's ``_total`` and the offset ``_before``: its total in preceding partitions minus ``start``."""
    summary = partitioned.groupBy(*group_by, "_range").agg(
        F.sum(value).alias("_total"), start.alias("_start")
    )
    summary_rows = as_tuples(
        collect_or_raise(summary, MAX_RANGES, "ranges and groups").sort_by("_range")
    )
    totals, offsets = Counter(), []
    for *group, _, subtotal, range_start in summary_rows:
        offsets.append(totals[tuple(group)] - range_start)
        totals[tuple(group)] += subtotal
    offsets_df = small_frame(
        partitioned.sparkSession,
        [
            (*row[:-2], totals[row[:-3]], offset)
            for row, offset in zip(summary_rows, offsets)
        ],
        summary.select(
            *group_by, "_range", "_total", col("_total").alias("_before")
        ).schema,
    )
    return partitioned.join(broadcast(offsets_df), [*group_by, "_range"])


def number_rows(
    df: DataFrame,
    order_by: Order,
    name: str,
    group_by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row index per group as ``name``, and optionally the group's row count as ``size``.

    Rows are range-partitioned, then sorted and numbered within each partition; only per-partition summaries are
    collected to the driver. A group may be as large as the table, but group keys must be low-cardinality and non-null,
    and ``order_by`` must have no ties. The partitions are materialized first, so a retried task cannot renumber rows.
    """
    keys = [*group_by, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    return _with_range_totals(partitioned, group_by, lit(1), F.min("_serial")).select(
        *df.columns,
        (col("_before") + col("_serial")).alias(name),
        *([col("_total").alias(size)] if size else []),
    )


def with_exclusive_cumsum(
    df: DataFrame,
    order_by: Order,
    value: Column,
    name: str,
    group_by: Sequence[str] = (),
    n_ranges: int | None = None,
) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the group's preceding rows, using the same approach as ``number_rows``.

    Set ``n_ranges`` when rows are large, so that each range partition is sorted in its own task.
    """
    keys = [*group_by, *order_by]
    partitioned = (
        df.repartitionByRange(n_ranges, *keys)
        if n_ranges
        else df.repartitionByRange(*keys)
    )
    materialized = materialize(partitioned.withColumn("_range", spark_partition_id()))
    with_offsets = _with_range_totals(materialized, group_by, value, lit(0))
    preceding = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_cumsum = coalesce(F.sum(value).over(preceding), lit(0))
    return (
        with_offsets.repartitionById(n_ranges, "_range") if n_ranges else with_offsets
    ).select(*df.columns, (col("_before") + local_cumsum).alias(name))


def top_rows(df: DataFrame, count: int, score: str, tiebreakers: Order) -> DataFrame:
    """Return the exact top ``count`` rows of a materialized table by ``score``.

    ``orderBy().limit()`` sends up to ``count`` rows from every partition to one task, so it is used only for
    small tables. Large tables are pre-filtered on an approximate quantile, with a margin wider than its error,
    and the remaining rows are ranked.
    """
    order_by = [desc(score), *tiebreakers]
    if is_smaller_than(df, TASK_BYTES):
        return df.orderBy(*order_by).limit(count)
    cutoff_quantile = 1 - count / max(df.count(), 1) - 3 * _QUANTILE_ERROR
    if cutoff_quantile > 0:
        df = df.where(
            col(score)
            >= df.approxQuantile(score, [cutoff_quantile], _QUANTILE_ERROR)[0]
        )
    return (
        number_rows(df, order_by, "_place").where(col("_place") < count).drop("_place")
    )


def mark_best(
    report: DataFrame, score: str, tiebreaker: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Flag each group's highest non-null score in a small report as ``is_best``; the lowest ``tiebreaker`` wins ties."""
    rank = row_number().over(
        Window.partitionBy(*group_by).orderBy(desc_nulls_last(score), tiebreaker)
    )
    return report.withColumn("is_best", (rank == 1) & col(score).isNotNull())
