"""Skew-aware joins between large fact tables and lookup tables."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType, StructType, VariantType

from reeltone.frames import as_tuples, collect_or_raise, small_frame
from reeltone.operators.ordering import top_rows
from reeltone.session import shuffle_partitions
from reeltone.storage import count_materialized_rows, is_smaller_than, materialize

# Maximum size of a broadcast table, both in Parquet and as the hash table built on the driver.
BROADCAST_BYTES = 32 * 2**20
# Maximum number of hot keys to broadcast when the full table is too large.
HOT_KEYS = 200_000
# Maximum number of keys to salt, and the minimum row count that justifies a separate salt bucket.
MAX_SALTED_KEYS = 20_000
ROWS_PER_SALT = 100

# Approximate per-row overhead of the broadcast hash table, on top of 8 bytes per value, regardless of compression.
_BYTES_PER_KEY = 64


def join_lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    uses: str,
    n_elements: int = 0,
) -> DataFrame:
    """Inner-join ``values`` from a materialized table with one row per key; ``uses`` names its key frequency column.

    A table within ``BROADCAST_BYTES`` is broadcast. Otherwise only the hot keys are broadcast, and
    the remaining facts use a shuffle join. Word frequencies follow Zipf's law, so that shuffle is small, and
    none of its keys is more frequent than any broadcast key. If even the hot keys are too large to
    broadcast, a salted join is used. If some values are arrays, ``n_elements`` is their total length.
    """
    keys = list(keys)
    max_rows = BROADCAST_BYTES // (_BYTES_PER_KEY + 8 * (len(values) + n_elements))
    lookup = table.select(*keys, *values)
    if (
        is_smaller_than(table, BROADCAST_BYTES)
        and count_materialized_rows(table) <= max_rows
    ):
        return facts.join(broadcast(lookup), keys)
    hot_lookup = materialize(
        top_rows(table, min(HOT_KEYS, max_rows), uses, keys).select(*keys, *values)
    )
    if not is_smaller_than(hot_lookup, BROADCAST_BYTES):
        return join_salted(
            facts, lookup, keys, table.select(*keys, col(uses).alias("count"))
        )
    cold_facts = facts.join(broadcast(hot_lookup.select(*keys)), keys, "left_anti")
    return facts.join(broadcast(hot_lookup), keys).unionByName(
        cold_facts.join(lookup, keys)
    )


def join_salted(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys to spread their rows across tasks.

    ``counts`` holds the number of fact rows per key as ``count``; if omitted, it is computed from ``facts``.
    Only the hashes of the ``MAX_SALTED_KEYS`` most frequent keys are broadcast; no key past that limit can hold more
    than 1 / ``MAX_SALTED_KEYS`` of the facts. Rows of ``other`` are replicated for each salt of their key. The salt
    is a deterministic hash of the fact's atomic values, so a retried task partitions its rows identically.
    """
    keys, spark = list(keys), facts.sparkSession
    key_hash = xxhash64(*keys)
    hot_keys = (
        (facts.groupBy(*keys).count() if counts is None else counts)
        .where(col("count") > ROWS_PER_SALT)
        .select(key_hash, "count")
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
    )
    max_salts = 4 * shuffle_partitions(spark)
    salt_counts = {
        key: min(int(count) // ROWS_PER_SALT + 1, max_salts)
        for key, count in as_tuples(
            collect_or_raise(hot_keys, MAX_SALTED_KEYS, "busy keys")
        )
    }
    if not salt_counts:
        return facts.join(other, keys, how)
    salt_counts_df = broadcast(
        small_frame(spark, salt_counts.items(), "_key_hash bigint, _n_parts int")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key_hash", key_hash)
            .join(salt_counts_df, "_key_hash", "left")
            .fillna({"_n_parts": 1})
        )

    salt = pmod(F.hash(lit(0), *_hashable_columns(facts.schema, col)), "_n_parts")
    salted = with_salt_count(facts).select(*facts.columns, salt.alias("_salt"))
    replicated = with_salt_count(other).select(
        *other.columns, expr("explode(sequence(0, _n_parts - 1)) AS _salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _hashable_columns(
    schema: StructType, get_column: Callable[[str], Column]
) -> Iterator[Column]:
    """Yield atomic-typed columns, recursing into structs; maps and variants cannot be hashed."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _hashable_columns(
                field.dataType, get_column(field.name).getField
            )
        elif isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        ):
            yield get_column(field.name)
