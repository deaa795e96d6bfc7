"""Input tables for the corpus jobs, and joins that avoid shuffling text where possible."""

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from reeltone import storage
from reeltone.operators.joins import join_salted
from reeltone.sources.tables import spread, table_path

# The column that identifies a row, or a conversation, in each table.
KEY_COLUMNS = {
    "documents": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
    "conversations": "conv_id",
}

# A side table is broadcast only if it is within both limits.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 8 * 2**20
# A larger table can broadcast a Bloom filter of this many 64-bit words instead. At the maximum
# key count, the filter still rejects half of the unmatched rows.
SIEVE_WORDS = 500_000
SIEVE_KEYS = 16_000_000


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def read_repartitioned(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Like ``read_table``, but repartition across all cores if the table has only a few small files."""
    return spread(
        read_table(spark, source, name), table_path(source, name), KEY_COLUMNS[name]
    )


def sanitise_utf8(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in the text column ``name``."""
    return make_valid_utf8(coalesce(name, lit(""))).alias(name)


def deduplicate_by_key(rows: DataFrame, key: str, content: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    The initial check for duplicates shuffles only the keys.
    """
    keyed_rows = rows.where(col(key).isNotNull())
    if keyed_rows.groupBy(key).count().where("count > 1").isEmpty():
        return keyed_rows
    max_row = max_by(struct("*"), struct(content)).alias("row")
    return keyed_rows.groupBy(key).agg(max_row).select("row.*")


class SideTable(NamedTuple):
    """A narrow table materialized in shared scratch storage, so its size is known."""

    frame: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "SideTable":
        materialized = storage.materialize(df)
        return cls(materialized, storage.count_materialized_rows(materialized))

    @property
    def is_small(self) -> bool:
        return self.n_rows <= BROADCAST_ROWS and storage.is_smaller_than(
            self.frame, BROADCAST_BYTES
        )

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        uses: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table, using a broadcast join if it is small and a shuffle join otherwise.

        For skewed joins, ``uses`` names this table's column with the number of ``rows`` per key, and hot
        keys are salted. Otherwise this table is the build side of a hash join, to avoid sorting wide rows.
        """
        if self.is_small:
            return rows.join(broadcast(self.frame), list(keys), how)
        if uses:
            return join_salted(
                rows,
                self.frame,
                keys,
                self.frame.select(*keys, col(uses).alias("count")),
                how,
            )
        return rows.join(self.frame.hint("shuffle_hash"), list(keys), how)

    def join_to_texts(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        uses: str | None = None,
    ) -> DataFrame:
        """Like ``join_to``, for rows that cost more to shuffle than to read twice.

        Only rows that pass a Bloom filter of this table's keys are shuffled; the rest cannot match.
        """
        if self.is_small or self.n_rows > SIEVE_KEYS:
            return self.join_to(rows, keys, how, uses)
        candidates, unmatched = self.sift(rows, keys)
        joined = self.join_to(candidates, keys, how, uses)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )

    def sift(self, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split rows into join candidates and non-matches with a Bloom filter. Each key sets three bits in one word."""
        key_hash = xxhash64(
            *(col(key).cast(self.frame.schema[key].dataType) for key in keys)
        )
        word_index = pmod(shiftright(key_hash, 18), SIEVE_WORDS).alias("sieve_word")
        bit_positions = (
            pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        mask = functools.reduce(lambda left, right: left.bitwiseOR(right), bits)
        bloom_filter = storage.materialize(
            self.frame.groupBy(word_index).agg(bit_or(mask).alias("sieve_bits"))
        )
        probed = rows.select("*", word_index).join(
            broadcast(bloom_filter), "sieve_word", "left"
        )
        may_match = coalesce("sieve_bits", lit(0)).bitwiseAND(mask) == mask
        return probed.where(may_match).drop(*bloom_filter.columns), probed.where(
            ~may_match
        ).drop(*bloom_filter.columns)
