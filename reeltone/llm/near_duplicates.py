"""Near-duplicate document clustering with HyperMinHash.

Each text is sketched, and LSH banding of the sketch registers assigns documents to buckets (see ``buckets``).
Full shingle sets are materialized only for documents that share a bucket.

Candidate pairs are filtered by their estimated Jaccard similarity, then verified against the full sets
of 64-bit shingle hashes. Banding has a false negative rate of about 1 in 100,000 for pairs exactly at
the threshold, and a much lower one for more similar pairs.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from reeltone.llm import buckets
from reeltone.llm.batches import as_binary, as_lists, flatten, map_chunks
from reeltone.llm.components import connected_components
from reeltone.llm.hyperminhash import band_keys, band_size, estimate_jaccard, sketch
from reeltone.llm.similar_sets import Members, SimilarityConfig, find_links_in_cells
from reeltone.llm.tables import SideTable, deduplicate_by_key
from reeltone.llm.words import set_digests, shingle_sets
from reeltone.storage import materialize

# A pair is verified unless its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` per ``doc_id``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size forms
    a single shingle. A null text or one without words has no shingles and matches nothing. Rows are
    deduplicated by id, keeping the text that sorts last. Rows with a null id and all other columns are
    ignored.
    """
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    components = buckets.assign_component_ids(*_find_duplicates(texts, similarity))
    return components.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``group_near_duplicates`` keeps per group, plus rows with a null id, all unchanged."""
    unique_docs = deduplicate_by_key(documents, "doc_id", "text")
    _, duplicates = _find_duplicates(unique_docs.select("doc_id", "text"), similarity)
    deduplicated = duplicates.join_to_texts(
        unique_docs.select("doc_id", struct("*").alias("row")), ["doc_id"], "left_anti"
    )
    return deduplicated.select("row.*").union(documents.where(col("doc_id").isNull()))


def _find_duplicates(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, SideTable]:
    """Return the materialized sketches, and ``doc_id, component`` for all but the first document of each group."""
    sketch_fn = functools.partial(_compute_sketches, similarity)
    sketches = materialize(
        map_chunks(
            texts,
            "text",
            sketch_fn,
            "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>",
        )
    )
    exact_duplicates = buckets.find_exact_duplicates(sketches)
    members = materialize(
        _find_candidate_members(
            exact_duplicates.join_to(sketches, ["doc_id"], "left_anti"), similarity
        )
    )
    candidates = SideTable.of(members.select("doc_id").distinct()).join_to_texts(
        texts, ["doc_id"], "left_semi"
    )
    candidate_sets = materialize(
        map_chunks(
            candidates,
            "text",
            sketch_fn,
            "doc_id bigint, shingles binary, registers binary, bands array<long>",
        )
    )
    components = connected_components(
        find_links_in_cells(
            buckets.build_pivot_cells(members),
            candidate_sets,
            similarity,
            _SketchedMembers,
        )
    )
    unresolved_cells = buckets.build_unresolved_bucket_cells(
        members, buckets.to_document_components(components)
    )
    extra_links = find_links_in_cells(
        unresolved_cells, candidate_sets, similarity, _SketchedMembers
    )
    return sketches, buckets.to_document_components(
        connected_components(
            components.union(extra_links).union(exact_duplicates.frame)
        )
    )


def _compute_sketches(similarity: SimilarityConfig, rows: pa.RecordBatch) -> dict:
    hashes, bounds = shingle_sets(rows["text"], similarity.shingle_words)
    registers = sketch(hashes, bounds)
    bands = band_keys(registers, band_size(similarity.percent))
    row_indices = np.arange(len(bounds))
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": np.diff(bounds),
        "digest": set_digests(hashes, bounds),
        "shingles": as_binary(hashes, bounds),
        "registers": as_binary(registers.ravel(), row_indices * registers.shape[1]),
        "bands": as_lists(bands.ravel(), row_indices * bands.shape[1]),
    }


def _find_candidate_members(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    eligible = sketches.where(buckets.can_have_near_duplicates(similarity.percent))
    return buckets.get_shared_bucket_members(
        eligible.selectExpr(
            "explode(bands) AS bucket", "doc_id", "n_shingles", "1 AS weight"
        )
    )


class _SketchedMembers(Members):
    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig):
        super().__init__(rows, similarity)
        self._registers = flatten(rows["registers"], np.uint16)[0].reshape(
            len(rows), -1
        )
        self._bands = rows["bands"].flatten().to_numpy().reshape(len(rows), -1)

    def plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that share a band with ``row`` and have a high enough estimate, highest first."""
        candidates = candidates[
            (self._bands[candidates] == self._bands[row]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        registers = self._registers
        threshold = self.percent / 100
        estimates, n_buckets = estimate_jaccard(
            registers[row],
            self.sizes[row],
            registers[candidates],
            self.sizes[candidates],
        )
        margins = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 1 / n_buckets
        )
        is_plausible = estimates >= threshold - margins
        return candidates[is_plausible][
            np.argsort(-estimates[is_plausible], kind="stable")
        ]
