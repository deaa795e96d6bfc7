"""Group bucketed candidate documents into connected components without enumerating every pair in a bucket.

1. Documents with identical shingle sets are exact duplicates, and only the first is bucketed.
2. Each document is compared with the pivots (first documents) of its buckets. This connects most of any
   near-duplicate cluster, however large, in linear work.
3. A bucket that now lies within one component is resolved. In the others, the documents outside the
   bucket's largest component are compared with all members, so no edge is missed.

The comparisons are expressed as cells (see ``similar_sets``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    row_number,
    struct,
    xxhash64,
)

from reeltone.llm.tables import SideTable
from reeltone.storage import count_materialized_rows, materialize

# Number of pivots a document is compared with in step 2, preferring those it shares the most buckets with.
_N_PIVOTS = 2


def find_exact_duplicates(documents: DataFrame) -> SideTable:
    """Return ``doc_id, first`` for documents whose non-empty shingle set has the same ``digest`` as an earlier one."""
    digests = documents.where("n_shingles > 0").select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    duplicates = SideTable.of(groups.where("size > 1")).join_to(
        digests, ["digest"], uses="size"
    )
    return SideTable.of(duplicates.where("doc_id <> first").select("doc_id", "first"))


def get_shared_bucket_members(postings: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, n_shingles, weight`` for multi-document buckets, with each bucket's ``first`` document.

    Near duplicates share many buckets, so buckets with identical members are deduplicated and their weights summed.
    """
    signature = (
        F.min("doc_id").alias("first"),
        count("*").alias("size"),
        bit_xor(xxhash64("doc_id")).alias("all"),
    )
    shared_buckets = (
        postings.groupBy("bucket", "weight").agg(*signature).where("size > 1")
    )
    merge_aggs = F.min("bucket").alias("bucket"), F.sum("weight").alias("weight")
    distinct_buckets = SideTable.of(
        shared_buckets.groupBy("first", "size", "all").agg(*merge_aggs).drop("all")
    )
    return distinct_buckets.join_to_texts(
        postings.drop("weight"), ["bucket"], uses="size"
    ).drop("size")


def can_have_near_duplicates(threshold_percent: int) -> Column:
    """Check whether a set can meet the threshold with one extra shingle; smaller sets only match exact duplicates."""
    return 100 * col("n_shingles") >= threshold_percent * (col("n_shingles") + 1)


def to_document_components(components: DataFrame) -> SideTable:
    """Convert the output of ``connected_components`` to a ``doc_id, component`` side table."""
    return SideTable(
        components.toDF("doc_id", "component"), count_materialized_rows(components)
    )


def assign_component_ids(documents: DataFrame, components: SideTable) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every document."""
    joined = components.join_to(
        documents.select("doc_id", "n_shingles"), ["doc_id"], "left"
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def build_pivot_cells(members: DataFrame) -> DataFrame:
    """Build one cell per pivot, whose core is the documents assigned to that pivot.

    ``members`` is the materialized output of ``get_shared_bucket_members``.
    """
    pivot_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("weight"), "first")
    )
    pivot_weights = _sum_weights(
        members.where("doc_id <> first"), "doc_id", "n_shingles", "first"
    )
    top_pivots = pivot_weights.withColumn("preference", pivot_rank).where(
        col("preference") <= _N_PIVOTS
    )
    stack_expr = "stack(2, doc_id, n_shingles, true, first, 0L, false) AS (doc_id, n_shingles, is_core)"
    return (
        top_pivots.selectExpr("first AS cell", stack_expr)
        .distinct()
        .withColumn("label", col("doc_id"))
    )


def build_unresolved_bucket_cells(
    members: DataFrame, components: SideTable
) -> DataFrame:
    """Build one cell per component that is the largest in an unresolved bucket, with all members of those buckets.

    Similar documents share many buckets; this grouping compares them once instead of once per bucket.
    For the same reason, a cell whose own component has more buckets in another cell is merged into that one.
    """
    labelled = components.join_to(members, ["doc_id"], "left").select(
        "bucket",
        "doc_id",
        "n_shingles",
        "weight",
        coalesce("component", "doc_id").alias("label"),
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.min(struct(-col("count"), "label"))["label"].alias("cell"),
            F.sum("count").alias("size"),
            count("*").alias("n_labels"),
        )
        .where("n_labels > 1")
    )
    unresolved_members = SideTable.of(unresolved_buckets).join_to(
        labelled, ["bucket"], uses="size"
    )
    cell_members = materialize(
        _sum_weights(unresolved_members, "cell", "doc_id", "n_shingles", "label")
    )
    max_weight_cell = F.min(struct(-col("weight"), "cell"))["cell"]
    targets = (
        _sum_weights(cell_members, "label", "cell")
        .groupBy("label")
        .agg(max_weight_cell.alias("home"))
    )
    cell_mapping = SideTable.of(
        targets.withColumnRenamed("label", "cell").join(
            cell_members.groupBy("cell").count(), "cell"
        )
    )
    merged = cell_mapping.join_to(cell_members, ["cell"], uses="count")
    return merged.selectExpr(
        "home AS cell", "doc_id", "n_shingles", "label", "label = home AS is_core"
    ).distinct()


def _sum_weights(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("weight").alias("weight"))
