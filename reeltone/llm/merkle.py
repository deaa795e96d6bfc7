"""Merkle manifest of a dataset: a single root hash and an inclusion proof for each row.

The rows of each source are the leaves of a tree whose root is that source's *subroot*. The subroots
are in turn the leaves of a tree whose root is the dataset *root*. While a level has more than one node,
every ``FAN_OUT`` consecutive nodes get a parent: the SHA-256 of their concatenated hex digests.

The base-``FAN_OUT`` digits of a node's rank encode its path. Each block of ``FAN_OUT ** BLOCK_LEVELS``
nodes is aggregated one digit at a time, with children nested as structs. Unnesting the block exposes
every node's siblings, so proofs need no join. Proofs for the block roots are built recursively, and
this upper part of the proof is unioned into each block's group as one extra row.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    substr,
    transform,
    when,
)

from reeltone.frames import Transform
from reeltone.llm.tables import SideTable
from reeltone.operators.joins import join_salted
from reeltone.operators.ordering import number_rows
from reeltone.session import shuffle_partitions
from reeltone.storage import materialize

FAN_OUT = 16
BLOCK_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64
_PROOF_TYPE = "array<struct<before: string, after: string>>"

Fields = Sequence[Column | str]


def leaf_digest(fields: Fields = FIELDS) -> Column:
    """Return a row's SHA-256 digest, encoding each field as ``<UTF-8 length>:<text>``, or ``-`` if it is null."""
    values = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def build_manifest(
    documents: DataFrame,
    fields: Fields = FIELDS,
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id, source``, the ``carried`` columns and ``leaf, subroot, root, proof`` for each input row.

    A proof lists, from the leaf up, the concatenated digests of the siblings ``before`` and ``after`` its node.
    Leaves are sorted by ``doc_id`` and sources in byte order, nulls first. Ties on id are broken by leaf
    digest, and each duplicate row gets its own leaf. Null and empty texts hash differently, texts are never
    truncated, other columns are ignored, and an empty input produces an empty manifest.
    """
    item = struct(
        "doc_id",
        "source",
        *(column.alias(name) for name, column in (carried or {}).items()),
    )
    tree_key = coalesce(concat(lit("+"), "source"), lit(""))
    leaves = materialize(
        documents.select(
            tree_key.alias("tree"),
            leaf_digest(fields).alias("digest"),
            item.alias("item"),
        )
    )
    numbered = number_rows(leaves, ["tree", "item.doc_id", "digest"], "place")
    source_stats = SideTable.of(
        numbered.groupBy("tree").agg(
            F.min("place").alias("first"), count("*").alias("size")
        )
    )
    ranked = source_stats.join_to(numbered, ["tree"], uses="size").withColumn(
        "rank", col("place") - col("first")
    )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        root_tree_columns = {"tree": lit(""), "size": lit(source_stats.n_rows)}
        nodes = number_rows(subroots.drop("rank"), ["tree"], "rank").withColumns(
            root_tree_columns
        )
        return _build_proofs(nodes, source_stats.n_rows, _build_root_proof).withColumn(
            "subroot", col("digest")
        )

    proofs = _build_proofs(
        ranked,
        source_stats.frame.agg(F.max("size")).first()[0] or 0,
        build_subroot_proofs,
    )
    return proofs.select(
        "item.*", col("digest").alias("leaf"), "subroot", "root", "proof"
    )


def verify_proofs(manifest: DataFrame, leaf: Column | str) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and the proof, and ``verified``, true if it matches ``root``."""
    computed_root = aggregate(
        "proof",
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", expr("(folded_root = root) IS TRUE")
    )


def proof_digest() -> Column:
    """Return the digest of all siblings in a manifest row's proof, level by level and from left to right."""
    return sha2(
        array_join(
            transform("proof", lambda step: concat(step.before, step.after)), ""
        ),
        256,
    )


def audit_copy(
    documents: DataFrame, manifest: DataFrame, root: str, fields: Fields = FIELDS
) -> DataFrame:
    """Validate a dataset copy against its manifest, trusting only ``root``, and return ``doc_id, leaf, status``.

    A row of the copy is ``intact`` if its leaf has a valid inclusion proof, and ``foreign`` otherwise. A verified
    leaf that occurs too few times in the copy is reported once as ``missing``. A modified row appears as both.
    """
    verified = verify_proofs(manifest.withColumn("root", lit(root)), "leaf").where(
        "verified"
    )
    actual = materialize(documents.select("doc_id", leaf_digest(fields).alias("leaf")))
    combined = verified.selectExpr("doc_id", "leaf", "1 AS listed").union(
        actual.selectExpr("doc_id", "leaf", "-1")
    )
    aggregations = (
        F.min("doc_id").alias("doc_id"),
        F.max("listed").alias("listed"),
        F.sum("listed").alias("lacking"),
    )
    leaf_stats = materialize(combined.groupBy("leaf").agg(*aggregations))
    joined = join_salted(actual, leaf_stats.select("leaf", "listed"), ["leaf"])
    missing = leaf_stats.where("lacking > 0").selectExpr("doc_id", "leaf", "'missing'")
    return joined.selectExpr(
        "doc_id", "leaf", "if(listed > 0, 'intact', 'foreign') AS status"
    ).union(missing)


def _build_proofs(
    nodes: DataFrame, max_size: int, build_upper_proofs: Transform
) -> DataFrame:
    """Return ``item, digest, subroot, root, proof`` for nodes with columns ``tree, rank, size, digest, item``.

    ``max_size`` is an upper bound on each tree's ``size``. ``build_upper_proofs`` does the same for the tree roots.
    """
    block_size = FAN_OUT**BLOCK_LEVELS
    block_roots = materialize(
        _roll_up(_assign_blocks(nodes, "digest")).selectExpr(
            "tree",
            "block AS rank",
            f"(size - 1) div {block_size} + 1 AS size",
            "node.digest",
            "struct(tree, block) AS item",
        )
    )
    block_proofs = (
        build_upper_proofs(block_roots)
        if max_size <= block_size
        else _build_proofs(
            block_roots, math.ceil(max_size / block_size), build_upper_proofs
        )
    )
    upper_proofs = block_proofs.selectExpr(
        "item.*", "struct(subroot, root, proof) AS above"
    )
    rows = _assign_blocks(nodes, "digest", "item").unionByName(
        upper_proofs, allowMissingColumns=True
    )
    return _unnest_proofs(_roll_up(rows, "above"))


def _build_root_proof(top: DataFrame) -> DataFrame:
    return top.selectExpr(
        "item",
        "digest",
        "digest AS subroot",
        "digest AS root",
        f"array()::{_PROOF_TYPE} AS proof",
    )


def _assign_blocks(nodes: DataFrame, *content: str) -> DataFrame:
    digits = (
        f"rank div {FAN_OUT**level} % {FAN_OUT} AS digit_{level}"
        for level in range(BLOCK_LEVELS)
    )
    block_expr = f"rank div {FAN_OUT**BLOCK_LEVELS} AS block"
    node_expr = f"struct({', '.join(content)}) AS node"
    return nodes.selectExpr("tree", block_expr, *digits, "size", node_expr)


def _roll_up(rows: DataFrame, *block_columns: str) -> DataFrame:
    """Aggregate each block into one row with its subtree nested in ``node``. Only the first grouping shuffles."""
    rows = rows.repartition(shuffle_partitions(rows.sparkSession), "tree", "block")
    digits = [f"digit_{level}" for level in range(BLOCK_LEVELS)]
    block_aggs = [first(name, True).alias(name) for name in ("size", *block_columns)]
    has_nodes = col("size").isNotNull()
    for level, digit in enumerate(digits):
        collected = collect_list(
            when(has_nodes, struct(col(digit).cast("int").alias("digit"), "node"))
        )
        children = array_sort(collected, lambda left, right: left.digit - right.digit)[
            "node"
        ].alias("children")
        child_digests = array_join("children.digest", "")
        digest = (
            when(_has_several_nodes(level), sha2(child_digests, 256))
            .otherwise(child_digests)
            .alias("digest")
        )
        rows = rows.groupBy("tree", "block", *digits[level + 1 :]).agg(
            *block_aggs, children
        )
        rows = rows.withColumn(
            "node", when(has_nodes, struct(digest, "children"))
        ).drop("children")
    return rows


def _unnest_proofs(blocks: DataFrame) -> DataFrame:
    """Unnest blocks level by level, prepending each child's siblings to its parent's proof."""

    def with_siblings(child: Column, index: Column) -> Column:
        before = F.left("run", index * _DIGEST_CHARS)
        after = substr("run", (index + 1) * _DIGEST_CHARS + 1)
        return struct(
            child.alias("node"),
            struct(before.alias("before"), after.alias("after")).alias("step"),
        )

    rows = blocks.select("size", "above.*", "node")
    for level in reversed(range(BLOCK_LEVELS)):
        rows = rows.withColumn("run", array_join("node.children.digest", ""))
        rows = rows.select(
            "size",
            "subroot",
            "root",
            "proof",
            inline(transform("node.children", with_siblings)),
        )
        extended_proof = array_prepend("proof", col("step"))
        rows = rows.withColumn(
            "proof",
            when(_has_several_nodes(level), extended_proof).otherwise(col("proof")),
        )
    return rows.select("node.item", "node.digest", "subroot", "root", "proof")


def _has_several_nodes(level: int) -> Column:
    return col("size") > FAN_OUT**level
