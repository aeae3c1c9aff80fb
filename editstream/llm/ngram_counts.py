"""Compute corpus-wide n-gram counts for every token without a broadcast or a row per token.

The corpus is tokenized once into blocks of a few megabytes. For each order, a block's distinct
n-grams and their counts in its training documents are shuffled to shards by hash. Each shard sums
the counts and returns the totals in request order. An n-gram is shuffled once per block regardless
of its frequency. N-grams are identified by 64-bit hashes and are never pruned.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from editstream.llm.batches import (
    SMALL_ROW_GROUP_OPTIONS,
    to_list_array,
    to_python_objects,
    dictionary_encode_words,
    get_list_lengths,
    lengths_to_offsets,
    configure_python_workers,
    flatten_lists,
)
from editstream.session import discarding_shuffles, materialize

TOKENS_PER_SHARD = 1_000_000

# Words never contain whitespace, so these sentinels are distinct from any real word.
_START, _END = map(xxhash.xxh64_intdigest, (b" start", b" end"))

_BLOCK_SCHEMA = (
    "doc_id array<long>, training array<boolean>, tuning array<boolean>, lengths array<long>, "
    "vocabulary binary, codes binary, n_tokens long, train_tokens long, train_docs long"
)
_REQUEST_SCHEMA = "block long, shard int, ngrams array<long>, counts array<int>"
_RESPONSE_SCHEMA = "block long, shard int, totals array<long>, shard_types long"


@dataclass(frozen=True)
class DocumentBlock:
    """A batch of documents whose token hashes are concatenated in the flat `tokens` array."""

    doc_ids: pa.Array
    training: np.ndarray
    tuning: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> DocumentBlock:
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), "<u8")
        tokens = vocabulary[_unpack_codes(row["codes"][0].as_py())]
        doc_fields = (
            flatten_lists(row[name]) for name in ("training", "tuning", "lengths")
        )
        return cls(row["doc_id"][0].values, *doc_fields, tokens)

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, lengths_to_offsets(self.lengths)[:-1])

    def previous(self, token_values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `token_values` by one token, using `fill_value` for each document's first token."""
        shifted = np.roll(token_values, 1)
        shifted[lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2, ..."""
        hashes = self.tokens
        while True:
            yield hashes
            hashes = _splitmix64_finalize(self.previous(hashes, _START)) + self.tokens


class NgramCounts:
    """Counts of all n-grams up to `order` in the training documents.

    `docs` must have `doc_id`, `text`, and the `training` and `tuning` flags. Tokens are words with A-Z
    lowercased, followed by an end token. `tokens`, `types` and `documents` are training set counts.
    """

    def __init__(
        self, docs: DataFrame, order: int, tokens_per_shard: int = TOKENS_PER_SHARD
    ):
        configure_python_workers(docs.sparkSession)
        blocks = docs.mapInArrow(
            lambda batches: map(_tokenize_batch, batches), _BLOCK_SCHEMA
        )
        blocks = blocks.withColumn("block", monotonically_increasing_id())
        self._blocks = materialize(
            blocks, compression="none", **SMALL_ROW_GROUP_OPTIONS
        )
        sums = self._blocks.agg(
            *map(F.sum, ("n_tokens", "train_tokens", "train_docs"))
        ).first()
        total_tokens, self.tokens, self.documents = (total or 0 for total in sums)
        n_shards = total_tokens // tokens_per_shard + 1

        # Process one order at a time so that only one order's requests are on disk.
        with discarding_shuffles(docs.sparkSession):
            self._replies = [
                materialize(
                    _aggregate_counts_by_shard(self._blocks, n, n_shards),
                    compression="zstd",
                )
                for n in range(1, order + 1)
            ]
        shard_types = self._replies[0].select("shard", "shard_types").distinct()
        self.types = shard_types.agg(F.sum("shard_types")).first()[0] or 0

    def map_blocks(
        self, func: Callable[[DocumentBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and its per-token n-gram counts (one array per order)."""

        def apply_with_counts(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = DocumentBlock.from_row(row), []
            for n, ngrams in zip(orders, block.ngrams()):
                totals = flatten_lists(
                    responses.filter(pc.field("n") == n).sort_by("shard")["totals"]
                )
                counts.append(totals[np.unique(ngrams, return_inverse=True)[1]])
            return func(block, counts)

        orders = range(1, len(self._replies) + 1)
        responses_by_order = (
            df.withColumn("n", lit(n)) for n, df in zip(orders, self._replies)
        )
        all_responses = reduce(DataFrame.unionByName, responses_by_order)
        cogrouped = self._blocks.groupBy("block").cogroup(
            all_responses.groupBy("block")
        )
        return cogrouped.applyInArrow(apply_with_counts, schema)


def _splitmix64_finalize(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each hash."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31


def _pack_codes(codes: np.ndarray) -> bytes:
    """Compress dictionary codes that are numbered from 1 in order of first occurrence.

    First occurrences can be inferred, so they are stored as -1. Byte shuffling improves compression.
    """
    is_first = np.diff(np.maximum.accumulate(codes), prepend=0) > 0
    byte_planes = (
        np.where(is_first, -1, codes).astype("<i4").view(np.uint8).reshape(-1, 4).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_codes(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    codes = np.stack(byte_planes, axis=1).view("<i4").ravel()
    return np.where(codes < 0, np.cumsum(codes < 0), codes)


def _tokenize_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a batch into one row, with tokens stored as `codes` into a `vocabulary` of hashes."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"].fill_null("")))
    doc_indices, codes, words = dictionary_encode_words(word_lists)
    vocabulary = [
        _END,
        *map(xxhash.xxh64_intdigest, to_python_objects(words.cast(pa.binary()))),
    ]
    n_words = np.bincount(doc_indices, minlength=len(docs))
    codes = np.insert(codes + 1, np.cumsum(n_words), 0)
    lengths = n_words + 1
    is_training = docs["training"].to_numpy(zero_copy_only=False)
    passthrough_cols = ("doc_id", "training", "tuning")
    return pa.record_batch(
        {
            **{
                name: to_list_array([0, len(docs)], docs[name])
                for name in passthrough_cols
            },
            "lengths": [lengths],
            "vocabulary": [np.array(vocabulary, "<u8").tobytes()],
            "codes": [_pack_codes(codes)],
            "n_tokens": [len(codes)],
            "train_tokens": [lengths[is_training].sum()],
            "train_docs": [is_training.sum()],
        }
    )


def _aggregate_counts_by_shard(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide counts of each block's distinct n-grams, sharded by hash range."""

    def build_block_requests(row: pa.RecordBatch) -> pa.RecordBatch:
        block = DocumentBlock.from_row(row)
        ngrams = next(itertools.islice(block.ngrams(), n - 1, None))
        distinct_ngrams, codes = np.unique(ngrams, return_inverse=True)
        counts = np.bincount(
            codes[block.per_token(block.training)], minlength=len(distinct_ngrams)
        )
        shard_ids, sizes = np.unique(
            (distinct_ngrams >> 32) * n_shards >> 32, return_counts=True
        )
        return pa.record_batch(
            {
                "block": pa.repeat(row["block"][0], len(shard_ids)),
                "shard": shard_ids.astype(np.int32),
                "ngrams": to_list_array(
                    lengths_to_offsets(sizes), distinct_ngrams.view(np.int64)
                ),
                "counts": to_list_array(
                    lengths_to_offsets(sizes), counts.astype(np.int32)
                ),
            }
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_block_requests(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        codes = np.unique(flatten_lists(requests["ngrams"]), return_inverse=True)[1]
        totals = np.bincount(codes, flatten_lists(requests["counts"])).astype(np.int64)
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "totals": to_list_array(
                    lengths_to_offsets(get_list_lengths(requests["ngrams"])),
                    totals[codes],
                ),
                "shard_types": np.full(len(requests), np.count_nonzero(totals)),
            }
        )

    return (
        blocks.mapInArrow(build_requests, _REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)
    )
