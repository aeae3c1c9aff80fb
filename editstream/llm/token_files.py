"""Storage for a tokenised corpus, with ids bit-packed to the minimum width for the vocabulary.

    blocks/   Consecutive whole documents. `payload` holds their token ids, `bits` bits each, least
              significant bit first. `offsets` holds the start of each document in `doc_ids`, plus
              the end of the last. `shard_offset` is the block's token offset within its `shard`.
    shards/   The global token offset of each shard. Written last, so it marks a complete write.

Both are stored as Parquet, so any file system Spark supports will work, retried tasks leave no
partial output, and lookups can use file statistics to skip irrelevant blocks.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from editstream.llm.batches import (
    SMALL_ROW_GROUP_OPTIONS,
    to_list_array,
    to_python_objects,
    get_list_lengths,
    lengths_to_offsets,
    configure_python_workers,
    flatten_lists,
)
from editstream.llm.chunks import ChunkEncoder, Encoder, merge_adjacent_chunks
from editstream.session import broadcast_if_small

TOKENS_PER_BLOCK = 65_536

_BLOCK_SCHEMA = (
    "shard int, shard_offset long, n_tokens long, min_doc_id long, max_doc_id long, "
    "doc_ids array<long>, offsets array<int>, bits int, payload binary"
)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids below 2**bits. Uses eight lanes because eight ids fill exactly `bits` bytes."""
    lanes = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = lanes[:, lane] << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at [`start`, `stop`), reading each from the 64-bit word at its first byte."""
    words = np.ndarray(len(payload), "<u8", payload + bytes(8), strides=(1,))
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    return (
        words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64) & (1 << bits) - 1
    ).astype(np.int32)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    eos_token_id: int,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenise `docs` (doc_id, text) and write them to a new corpus, in ascending `doc_id` order.

    `tokenizer_path` is a `tokenizers` library file. `eos_token_id` is appended to each document.
    No other special tokens are added, and special-token strings in the input are encoded as plain
    text. Null text is treated as empty. Every row is written: null `doc_id`s sort first, and ties
    are broken by text hash. Other columns are ignored. Blocks hold about `block_tokens` tokens,
    but can be larger because documents are never split.
    """
    spark = docs.sparkSession
    configure_python_workers(spark)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    bits = max(1, eos_token_id, *tokenizer.get_vocab().values()).bit_length()
    encoder = spark.sparkContext.broadcast(_build_encoder(tokenizer))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            encoded = encoder.value(batch["text"])
            ids = np.insert(
                flatten_lists(encoded),
                np.cumsum(get_list_lengths(encoded)),
                eos_token_id,
            )
            offsets = lengths_to_offsets(get_list_lengths(encoded) + 1)
            block_starts = np.unique(offsets[:-1] // block_tokens, return_index=True)[1]
            for start, end in itertools.pairwise([*block_starts, len(batch)]):
                yield _build_block(
                    batch[start:end],
                    offsets[start : end + 1],
                    ids,
                    bits,
                    tokens_written,
                )
            tokens_written += len(ids)

    sort_keys = "doc_id", xxhash64("text")
    texts = docs.select(col("doc_id").cast("long"), "text")
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = shards.withColumn("shard", spark_partition_id()).mapInArrow(
        pack_blocks, _BLOCK_SCHEMA
    )
    blocks.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
        f"{path}/blocks", compression="none"
    )

    shard_sizes = (
        _read_blocks(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset) and `token_ids`.

    `doc_ids` is an optional inclusive (min, max) filter; only blocks that overlap it are read.
    """
    blocks = _read_blocks_with_offsets(spark, path)
    doc_filter = lit(True)
    if doc_ids:
        min_id, max_id = doc_ids
        blocks = blocks.filter(
            (col("max_doc_id") >= min_id) & (col("min_doc_id") <= max_id)
        )
        doc_filter = col("doc_id").between(min_id, max_id)
    documents = blocks.mapInArrow(
        _unpack_blocks, "doc_id long, start long, token_ids array<int>"
    )
    return documents.filter(doc_filter)


def map_token_files(
    spark: SparkSession,
    path: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `transform` to batches of `read_token_files` rows, within the task that reads them."""
    blocks = _read_blocks_with_offsets(spark, path)
    return blocks.mapInArrow(
        lambda batches: map(transform, _unpack_blocks(batches)), schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets [`start`, `stop`), as one (`start`, `token_ids`) row per block."""

    def unpack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            local_start, local_stop = np.clip(
                np.array([start, stop]) - block["start"], 0, block["n_tokens"]
            )
            ids = unpack_ids(block["payload"], block["bits"], local_start, local_stop)
            yield pa.record_batch(
                {"start": [block["start"] + local_start], "token_ids": [ids]}
            )

    blocks = _read_blocks_with_offsets(spark, path)
    blocks = blocks.filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    return blocks.mapInArrow(unpack_range, "start long, token_ids array<int>")


def _build_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a caching chunk encoder if it is exact for this tokenizer, else a full-text encoder."""
    tokenizer.no_padding()
    tokenizer.no_truncation()
    config = json.loads(tokenizer.to_str())
    vocabulary = tokenizer.get_vocab()
    required_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if not (
        required_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and not any(
            map(
                config["model"].get, ("continuing_subword_prefix", "end_of_word_suffix")
            )
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
    ):
        return partial(_encode_texts, tokenizer)
    # Byte-level tokens use one character per byte, so string length equals byte length.
    token_bytes = np.bincount(
        list(vocabulary.values()), list(map(len, vocabulary))
    ).astype(int)
    return ChunkEncoder(partial(_encode_chunks, tokenizer, token_bytes))


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Encode merged chunks to reduce per-text overhead, then split the ids by byte offset."""
    ids = flatten_lists(_encode_texts(tokenizer, merge_adjacent_chunks(chunks)))
    chunk_starts = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
    return to_list_array(
        np.searchsorted(lengths_to_offsets(token_bytes[ids]), chunk_starts), ids
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    # Each Spark task has one core, so tokenizer threads would only increase memory usage.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    # This flag does not survive pickling, so it is set where the tokenizer is used.
    tokenizer.encode_special_tokens = True
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    ids = [encode([text])[0].ids for text in to_python_objects(texts.fill_null(""))]
    return pa.array(ids, pa.list_(pa.int32()))


def _build_block(
    docs: pa.RecordBatch,
    offsets: np.ndarray,
    ids: np.ndarray,
    bits: int,
    base_offset: int,
) -> pa.RecordBatch:
    """Pack `docs` into a block. `offsets` index `ids`, which start at shard offset `base_offset`."""
    sorted_doc_ids = docs["doc_id"].drop_null() or docs["doc_id"]
    return pa.record_batch(
        {
            "shard": docs["shard"][:1],
            "shard_offset": [base_offset + offsets[0]],
            "n_tokens": [offsets[-1] - offsets[0]],
            "min_doc_id": sorted_doc_ids[:1],
            "max_doc_id": sorted_doc_ids[-1:],
            "doc_ids": to_list_array([0, len(docs)], docs["doc_id"]),
            "offsets": [(offsets - offsets[0]).astype(np.int32)],
            "bits": pa.array([bits], pa.int32()),
            "payload": [pack_ids(ids[offsets[0] : offsets[-1]], bits)],
        }
    )


def _unpack_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in itertools.chain.from_iterable(batch.to_pylist() for batch in blocks):
        offsets = np.array(block["offsets"], np.int64)
        ids = unpack_ids(block["payload"], block["bits"], 0, offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
                "token_ids": to_list_array(offsets, ids),
            }
        )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _read_blocks_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the blocks and add each block's global token offset as `start`."""
    configure_python_workers(spark)
    shards = broadcast_if_small(
        spark.read.parquet(f"{path}/shards"), max_rows=2_000_000
    )
    blocks = _read_blocks(spark, path).join(shards, "shard")
    return blocks.withColumn("start", col("shard_start") + col("shard_offset"))
