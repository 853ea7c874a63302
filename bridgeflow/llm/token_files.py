"""Storage for token IDs as Huffman-coded blocks.

A store is a directory containing:

- `blocks/`: one file per `shard` of consecutive documents, with one Parquet row per block. Blocks
  hold whole documents and record their `doc_ids` and `lengths`, the token `offset` in the shard,
  the encoded `payload` with its `crc32`, and `checkpoints`, the bit offset of every n-th token.
- `shards/`: the starting token offset of each shard.
- `code.json`: the code length of each token ID and the checkpoint interval. It is written last, so
  it also serves as the commit marker.

Given the Huffman code, each block can be decoded independently, from its start or any checkpoint.
"""

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from bridgeflow.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    rebatch_by_size,
)
from bridgeflow.llm.huffman import HuffmanCode
from bridgeflow.llm.rows import use_small_batches
from bridgeflow.llm.tokenizing import UINT32_ID_DTYPE, id_type
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.sources.folders import Folder
from bridgeflow.sources.scratch import materialize, scratch_scope

MAX_CODE_BITS = 18
BLOCK_TOKENS = 1 << 19
CHECKPOINT_TOKENS = 256

_CODE_FILE = "code.json"
_BLOCK_SCHEMA = """
    shard long, offset long, doc_ids array<long>, lengths array<long>,
    checkpoints array<long>, payload binary, crc32 long
"""
_BLOCK_SIZE = "aggregate(lengths, 0L, (total, length) -> total + length)"
_MAX_OFFSET = 2**63 - 1
# Keep row groups small: readers buffer a full row group, and each row here is an entire block.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class TokenFiles:
    """Reads and writes the token store at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def write(
        self,
        tokens: DataFrame,
        max_bits: int = MAX_CODE_BITS,
        block_tokens: int = BLOCK_TOKENS,
        checkpoint_tokens: int = CHECKPOINT_TOKENS,
    ) -> None:
        """Write the packed `ids` of all rows to an empty directory, in ascending `doc_id` order.

        The Huffman code is built from global token counts, with code lengths capped at `max_bits`.
        Null `ids` are treated as empty, and documents longer than `block_tokens` get a larger
        block. Null `doc_id` values sort last. Rows with duplicate `doc_id` values are all written,
        ordered by content hash. Empty input gives an empty store, and other columns are ignored.
        """
        if self.folder.entries():
            raise FileExistsError(f"{self.path} is not empty")
        use_small_batches(tokens)
        dtype = id_type(tokens)
        df = tokens.selectExpr(
            "cast(doc_id AS long) AS doc_id",
            "coalesce(ids, X'') AS ids",
            "monotonically_increasing_id() AS line",
        )
        with scratch_scope():
            df = materialize(df, compression="zstd")
            code = HuffmanCode.from_counts(_count_tokens(df, dtype), max_bits)
            # Including `line` in the sort key spreads duplicate rows across shards to avoid skew.
            sorted_df = df.orderBy(asc_nulls_last("doc_id"), xxhash64("ids"), "line")
            blocks = _encode_shards(
                sorted_df.drop("line"), dtype, code, block_tokens, checkpoint_tokens
            )
            blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(
                f"{self.path}/blocks", compression="none"
            )

        sizes = aggregate(self._blocks(), ["shard"], tokens=f"sum({_BLOCK_SIZE})")
        offsets = sizes.selectExpr(
            "shard", "sum(tokens) OVER (ORDER BY shard) - tokens AS before"
        )
        offsets.write.parquet(f"{self.path}/shards")
        metadata = {
            "checkpoint_tokens": checkpoint_tokens,
            "lengths": code.lengths.tolist(),
        }
        self.folder.write_text(_CODE_FILE, json.dumps(metadata, separators=(",", ":")))

    def read(self, start: int = 0, stop: int = _MAX_OFFSET) -> DataFrame:
        """Read each document's `doc_id`, token offset (`start`), `n_tokens` and 32-bit `ids`.

        Only documents that begin in the token range [`start`, `stop`) are decoded. A block
        checksum mismatch fails the job.
        """
        if not self.folder.has(_CODE_FILE):
            raise FileNotFoundError(f"{self.path} holds no complete token store")
        metadata = json.loads(self.folder.read_text(_CODE_FILE))
        code = HuffmanCode(metadata["lengths"])
        interval = metadata["checkpoint_tokens"]

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    yield _decode_documents(block, code, interval, start, stop)

        shards = broadcast_if_small(self.spark.read.parquet(f"{self.path}/shards"))
        blocks = (
            self._blocks()
            .join(shards, "shard")
            .selectExpr("*", "before + offset AS start")
        )
        use_small_batches(blocks)
        return blocks.filter(
            f"start < {stop} AND start + {_BLOCK_SIZE} >= {start}"
        ).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(f"{self.path}/blocks")


def _count_tokens(df: DataFrame, dtype: np.dtype) -> np.ndarray:
    """Count occurrences of each token ID, collecting at most one row per vocabulary entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "ids"):
            counts = np.bincount(flatten_bytes(batch["ids"])[0].view(dtype))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
            )

    partial_counts = df.select("ids").mapInArrow(count, "id long, uses long")
    totals = aggregate(partial_counts, ["id"], uses="sum(uses)").toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["uses"].to_numpy()
    return counts


def _encode_shards(
    df: DataFrame, dtype: np.dtype, code: HuffmanCode, block_tokens: int, interval: int
) -> DataFrame:
    """Encode each partition of the sorted `df` as one shard of blocks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in rebatch_by_size(batches, "ids", block_tokens * dtype.itemsize):
            data, byte_offsets = flatten_bytes(batch["ids"])
            payload, checkpoints = code.encode(data.view(dtype), interval)
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "offset": [offset],
                    "doc_ids": _to_single_list_array(batch["doc_id"]),
                    "lengths": _to_single_list_array(
                        np.diff(byte_offsets) // dtype.itemsize
                    ),
                    "checkpoints": _to_single_list_array(checkpoints),
                    "payload": [payload],
                    "crc32": [zlib.crc32(payload)],
                }
            )
            offset += len(data) // dtype.itemsize

    return df.mapInArrow(encode, _BLOCK_SCHEMA)


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _decode_documents(
    block: pa.StructScalar, code: HuffmanCode, interval: int, start: int, stop: int
) -> pa.RecordBatch:
    """Decode the documents in `block` that begin in the global token range [`start`, `stop`)."""
    payload = block["payload"].as_py()
    block_start = block["start"].as_py()
    if zlib.crc32(payload) != block["crc32"].as_py():
        raise ValueError(f"the block at token {block_start} is damaged")
    offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
    first, last = (offsets[:-1] + block_start).searchsorted([start, stop])
    offsets = offsets[first : last + 1]
    checkpoints = block["checkpoints"].values.to_numpy()
    ids = code.decode(payload, checkpoints, interval, offsets[0], offsets[-1])
    return pa.record_batch(
        {
            "doc_id": block["doc_ids"].values[first:last],
            "start": offsets[:-1] + block_start,
            "n_tokens": np.diff(offsets),
            "ids": binary_array(ids.astype(UINT32_ID_DTYPE), offsets - offsets[0]).cast(
                pa.binary()
            ),
        }
    )
