"""Read and write a tokenised corpus as Huffman-coded binary files, in ascending ``doc_id`` order.

Directory layout:

``code.bin``
    One byte per token id: its canonical Huffman code length, derived from corpus-wide token counts.
``shards/part-NNNNNN.bin``
    Blocks of whole documents. Given the code, each block can be decoded independently.
``blocks/``
    A Parquet index: each block's ``shard, offset, n_bytes``, its ``first_doc_id, last_doc_id``, its
    ``n_tokens`` and its ``start``, the token offset of the block in the corpus.

Blocks are little-endian and contain: the magic bytes ``HUF1``; the document count and the CRC-32 of the
body, 32 bits each; per document, a 64-bit id, a 32-bit token count and a flag byte that is 1 if the id
is null; per checkpoint, a 64-bit offset in bits; and the encoded token ids, most significant bit first.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, greatest, lit, rand

from reeltone import storage
from reeltone.frames import collect_or_raise
from reeltone.llm.batches import (
    Batches,
    as_binary,
    lengths_to_bounds,
    chunk_ranges,
    flatten,
    map_batches,
    map_chunks,
    parent_indices,
)
from reeltone.llm.huffman import HuffmanCode, checkpoint_bounds
from reeltone.llm.tables import sanitise_utf8
from reeltone.llm.tokens import ID_TYPE, SharedTokenizer
from reeltone.operators.ordering import with_exclusive_cumsum
from reeltone.session import shuffle_partitions

BLOCK_BYTES = 2**20
TOKENS_PER_SHARD = 2**27

_SAMPLES_PER_SHARD = 50
_MAGIC = b"HUF1"
_HEADER = struct.Struct("<4sII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("is_null", "?")])
_CHECKPOINT_DTYPE = np.dtype("<i8")
_BLOCK_FIELDS = "shard int, offset bigint, n_bytes bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"


def write_token_files(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    folder: str,
    end_id: int,
    max_code_bits: int = 20,
) -> None:
    """Tokenise each text, append ``end_id``, and write the result atomically to ``folder``.

    Texts are tokenised once, and only the compressed tokens are shuffled. A null or empty text yields
    just ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by their encoded bytes, and
    null ids sort last. Other columns are ignored. An existing folder is left unchanged.
    """
    spark = documents.sparkSession
    id_type = tokenizer.narrow_type(end_id)

    def tokenize(batch: pa.RecordBatch) -> dict:
        ids, bounds = tokenizer.encode(batch["text"], end_id)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(bounds),
            "ids": as_binary(ids.astype(id_type), bounds),
        }

    def write_files(staging_dir: str) -> None:
        texts = documents.select("doc_id", sanitise_utf8("text"))
        tokens = storage.materialize(
            map_chunks(
                texts, "text", tokenize, "doc_id bigint, n_tokens bigint, ids binary"
            )
        )
        counts = _count_ids(tokens, id_type, max(tokenizer.n_ids, end_id + 1))
        code = HuffmanCode.for_counts(counts, max_code_bits)
        storage.write_bytes(spark, f"{staging_dir}/code.bin", code.lengths.tobytes())
        n_shards = max(
            math.ceil(counts.sum() / TOKENS_PER_SHARD), shuffle_partitions(spark)
        )
        sharded = _encode_and_shard(
            tokens,
            id_type,
            code,
            _compute_shard_boundaries(tokens, int(counts.sum()), n_shards),
        )
        blocks = _write_shards(sharded, storage.as_uri(spark, staging_dir))
        with_exclusive_cumsum(
            blocks, ["shard", "offset"], col("n_tokens"), "start"
        ).write.parquet(f"{staging_dir}/blocks")

    storage.write_atomically(spark, folder, write_files)


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    If ``doc_id_range`` is given, only documents in that inclusive range are returned, and only their
    blocks are read. A corrupt block raises an error.
    """
    uri = storage.as_uri(spark, folder)

    def read_blocks(batches: Batches) -> Iterator[dict]:
        code = HuffmanCode(
            np.frombuffer(storage.read_in_task(f"{uri}/code.bin"), np.uint8)
        )
        fs, root = storage.resolve_arrow_file_system(uri)
        for block in (block for batch in batches for block in batch.to_pylist()):
            with fs.open_input_file(_shard_path(root, block["shard"])) as file:
                yield _unpack_block(
                    file.read_at(block["n_bytes"], block["offset"]),
                    code,
                    block["start"],
                )

    blocks = spark.read.parquet(f"{folder}/blocks")
    if doc_id_range:
        ends_before_range = coalesce(col("last_doc_id") < doc_id_range[0], lit(False))
        blocks = blocks.where(
            (col("first_doc_id") <= doc_id_range[1]) & ~ends_before_range
        )
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(
        math.ceil(n_bytes / storage.TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    documents = map_batches(
        blocks.repartitionByRange(n_tasks, "start"), read_blocks, schema
    )
    return (
        documents.where(col("doc_id").between(*doc_id_range))
        if doc_id_range
        else documents
    )


def _count_ids(tokens: DataFrame, id_type: np.dtype, n_ids: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[dict]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for chunk in chunk_ranges(batch["ids"]):
                counts += np.bincount(
                    flatten(batch["ids"][chunk], id_type)[0], minlength=n_ids
                )
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        tokens.select("ids"), count_partition, "id bigint, count bigint"
    )
    ids, totals = collect_or_raise(
        partial_counts.groupBy("id").sum("count"), n_ids, "distinct ids"
    ).columns
    counts = np.zeros(n_ids, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _compute_shard_boundaries(
    tokens: DataFrame, n_tokens: int, n_shards: int
) -> np.ndarray:
    """Return the upper ``doc_id`` bound of every shard but the last, roughly balancing token counts.

    Bounds are sampled from the materialized ids; Spark's range partitioning would encode everything twice.
    """
    n_samples = _SAMPLES_PER_SHARD * n_shards
    tokens_per_sample = n_tokens / n_samples
    is_sampled = col("doc_id").isNotNull() & (
        rand(0) * tokens_per_sample < col("n_tokens")
    )
    sample = tokens.where(is_sampled).select(
        "doc_id", greatest("n_tokens", lit(tokens_per_sample)).alias("weight")
    )
    doc_ids, weights = (
        collect_or_raise(sample, 10 * n_samples, "sampled ids")
        .sort_by("doc_id")
        .columns
    )
    cum_weights = np.cumsum(weights.to_numpy())
    boundary_indices = np.searchsorted(
        cum_weights, np.arange(1, n_shards) * cum_weights.max(initial=0) / n_shards
    )
    return np.append(doc_ids.to_numpy(), 0)[boundary_indices]


def _encode_and_shard(
    tokens: DataFrame, id_type: np.dtype, code: HuffmanCode, upper_bounds: np.ndarray
) -> DataFrame:
    """Huffman-encode the documents and sort them into one partition per shard."""

    def encode(batch: pa.RecordBatch) -> dict:
        ids, bounds = flatten(batch["ids"], id_type)
        encoded, byte_bounds, checkpoints = code.encode(ids, bounds)
        return {
            "shard": np.searchsorted(
                upper_bounds,
                batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(),
            ),
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(bounds),
            "coded": as_binary(encoded, byte_bounds),
            "checkpoints": as_binary(
                checkpoints.astype(_CHECKPOINT_DTYPE),
                checkpoint_bounds(np.diff(bounds)),
            ),
        }

    return (
        map_chunks(
            tokens,
            "ids",
            encode,
            "shard int, doc_id bigint, n_tokens bigint, coded binary, checkpoints binary",
        )
        .repartitionById(len(upper_bounds) + 1, "shard")
        .sortWithinPartitions(asc_nulls_last("doc_id"), "coded", "n_tokens")
    )


def _write_shards(sharded: DataFrame, uri: str) -> DataFrame:
    """Write each partition's shard file and return the materialized block index.

    Each file is renamed into place only when complete, and a retried task writes the same bytes.
    """

    def write_partition(batches: Batches) -> Iterator[dict]:
        blocks = (
            batch[chunk]
            for batch in batches
            for chunk in chunk_ranges(batch["coded"], BLOCK_BYTES)
        )
        if (block := next(blocks, None)) is None:
            return
        fs, root = storage.resolve_arrow_file_system(uri)
        fs.create_dir(f"{root}/shards")
        shard = block["shard"][0].as_py()
        temp_path = f"{root}/shards/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            while block is not None:
                yield {
                    "shard": [shard],
                    "offset": [file.tell()],
                    "n_bytes": [file.write(_pack_block(block))],
                    "first_doc_id": block["doc_id"][:1],
                    "last_doc_id": block["doc_id"][-1:],
                    "n_tokens": [block["n_tokens"].to_numpy().sum()],
                }
                block = next(blocks, None)
        fs.move(temp_path, _shard_path(root, shard))

    return storage.materialize(map_batches(sharded, write_partition, _BLOCK_FIELDS))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shards/part-{shard:06d}.bin"


def _pack_block(batch: pa.RecordBatch) -> bytes:
    documents = np.zeros(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["is_null"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
    )
    documents["n_tokens"] = batch["n_tokens"]
    encoded, byte_bounds = flatten(batch["coded"])
    checkpoints, doc_bounds = flatten(batch["checkpoints"], _CHECKPOINT_DTYPE)
    block_checkpoints = (
        checkpoints + 8 * byte_bounds[parent_indices(doc_bounds)]
    ).astype(_CHECKPOINT_DTYPE)
    body = documents.tobytes() + block_checkpoints.tobytes() + encoded.tobytes()
    return _HEADER.pack(_MAGIC, len(batch), zlib.crc32(body)) + body


def _unpack_block(block: bytes, code: HuffmanCode, start: int) -> dict:
    magic, n_documents, checksum = _HEADER.unpack_from(block)
    body = block[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise OSError(f"the block of token ids that starts at id {start:,} is damaged")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    n_tokens = documents["n_tokens"].astype(np.int64)
    checkpoints = np.frombuffer(
        body, _CHECKPOINT_DTYPE, checkpoint_bounds(n_tokens)[-1], documents.nbytes
    )
    ids = code.decode(
        body[documents.nbytes + checkpoints.nbytes :], checkpoints, n_tokens
    )
    bounds = lengths_to_bounds(n_tokens)
    return {
        "doc_id": pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        ),
        "start": start + bounds[:-1],
        "n_tokens": n_tokens,
        "ids": as_binary(ids.astype(ID_TYPE, copy=False), bounds),
    }
