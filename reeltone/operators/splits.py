"""Deterministic splits of labelled rows: holdout, stacking layers and cross-validation folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    expr,
    lit,
    md5,
    substring,
    when,
)

from reeltone.operators.ordering import number_rows

FOLD_COUNTS = (3, 5, 10)
FOLD_COLUMNS = tuple(f"fold_{k}" for k in FOLD_COUNTS)


def hashed_split(key: str, seed: int = 42) -> Column:
    """Assign about 25% of keys to ``holdout`` and the rest to ``fit`` by hash, independently of other rows."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    hash_value = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return when(hash_value % 4 == 0, "holdout").otherwise("fit")


def with_split_name(reviews: DataFrame) -> DataFrame:
    """Add ``split_name``: ``test`` for unlabelled reviews, otherwise ``fit`` or ``holdout``."""
    return reviews.withColumn(
        "split_name",
        when(col("label").isNull(), "test").otherwise(hashed_split("review_id")),
    )


def is_labelled_in(*split_names: str) -> Column:
    """Return a predicate matching labelled rows in any of the given splits."""
    return col("split_name").isin(*split_names) & col("label").isNotNull()


def class_sizes(labelled: DataFrame) -> tuple[int, int]:
    """Return the row counts of class 0 and class 1."""
    return tuple(
        labelled.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )


def assign_stacking_layers(rows: DataFrame) -> DataFrame:
    """Number the labelled rows, fit before holdout, and assign the last 20% to ``layer`` 2."""
    labelled = rows.where(is_labelled_in("fit", "holdout")).select(
        "row_id", "split_name", "label"
    )
    numbered = number_rows(labelled, ["split_name", "row_id"], "position", size="n")
    layer = expr("CASE WHEN position >= n - n DIV 5 THEN 2 ELSE 1 END")
    return numbered.select("row_id", "position", "label", layer.alias("layer"))


def assign_folds(labelled: DataFrame) -> DataFrame:
    """Assign stratified folds, returning ``row_id, label`` and ``fold_<k>`` for each of ``FOLD_COUNTS``.

    Each class is split, in ``row_id`` order, into k contiguous blocks whose sizes differ by at most
    one, with the larger blocks first.
    """
    ranked = number_rows(
        labelled.select("row_id", "label"), ["row_id"], "place", ["label"], size="n"
    )
    folds = [
        expr(
            f"""CASE WHEN place < (n % {k}) * (n DIV {k} + 1) THEN place DIV (n DIV {k} + 1)
                     ELSE (place - n % {k}) DIV (n DIV {k}) END"""
        )
        .cast("int")
        .alias(name)
        for k, name in zip(FOLD_COUNTS, FOLD_COLUMNS)
    ]
    return ranked.select("row_id", "label", *folds)
