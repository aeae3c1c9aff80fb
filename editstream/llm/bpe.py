"""Byte-level BPE encoding and decoding with a vocabulary loaded from a ranks file."""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator, Mapping
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from editstream.llm.batches import (
    to_list_array,
    to_python_objects,
    get_list_lengths,
    lengths_to_offsets,
    configure_python_workers,
)
from editstream.llm.chunks import SPLIT_PATTERN, ChunkEncoder

Ranks = Mapping[bytes, int]

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read one base64 token and rank per line. The rank is the token's id and merge priority."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode each row's full `text` into `token_ids`, replacing any column of that name.

    There are no special tokens. Null and empty texts both produce an empty array.
    """
    encoder = _broadcast_encoder(docs.sparkSession, ranks)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value(texts)

    return docs.withColumn("token_ids", encode("text"))


def decode_tokens(rows: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column of that name.

    The output stays binary because a truncated sequence may end mid-character. It is null if
    `token_ids` is null or contains an out-of-vocabulary id.
    """
    decoder = _broadcast_decoder(rows.sparkSession, ranks)

    @arrow_udf("binary")
    def decode(sequences: pa.Array) -> pa.Array:
        return decoder.value(sequences)

    return rows.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Compute the result of `encode_texts` followed by `decode_tokens` in a single pass.

    Chaining the two makes Spark encode each text twice: once for its ids and again for the decoder.
    """
    encoder = _broadcast_encoder(docs.sparkSession, ranks)
    decoder = _broadcast_decoder(docs.sparkSession, ranks)

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.value(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.value(ids)], ["token_ids", "decoded"]
        )

    result = round_trip("text")
    return docs.withColumns({"token_ids": result.token_ids, "decoded": result.decoded})


def _broadcast_encoder(spark: SparkSession, ranks: Ranks) -> Broadcast:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every byte")
    configure_python_workers(spark)
    return spark.sparkContext.broadcast(ChunkEncoder(partial(encode_all, ranks)))


def _broadcast_decoder(spark: SparkSession, ranks: Ranks) -> Broadcast:
    configure_python_workers(spark)
    ids = pa.array(ranks.values(), pa.int64())
    tokens = pa.array(ranks.keys(), pa.binary())
    return spark.sparkContext.broadcast(partial(_decode_batch, ids, tokens))


def _decode_batch(ids: pa.Array, tokens: pa.Array, sequences: pa.Array) -> pa.Array:
    pieces = tokens.take(pc.index_in(sequences.flatten().cast(pa.int64()), ids))
    decoded = pc.binary_join(
        to_list_array(lengths_to_offsets(get_list_lengths(sequences)), pieces), b""
    )
    return pc.if_else(sequences.is_valid(), decoded, None)


def encode_all(ranks: Ranks, texts: pa.Array) -> pa.ListArray:
    """Encode each text to token ids, applying BPE merges within each pre-tokenized piece."""
    sentinel_rank = max(ranks.values()) + 1
    ids = []
    offsets = [0]
    for pieces in _pretokenize(texts):
        for piece in map(str.encode, pieces):
            ids += (
                [ranks[piece]]
                if piece in ranks
                else _apply_bpe_merges(piece, ranks, sentinel_rank)
            )
        offsets.append(len(ids))
    return to_list_array(offsets, np.array(ids, np.int32))


def _pretokenize(texts: pa.Array) -> Iterator[list[str]]:
    """Split each text by `SPLIT_PATTERN`, treating alphanumerics unknown to Arrow as symbols."""
    masked_texts = pc.replace_substring_regex(
        texts, _build_unicode_mismatch_pattern(), "#"
    )
    for text, masked_text in zip(
        to_python_objects(texts), to_python_objects(masked_texts)
    ):
        if text == masked_text:
            yield _SPLIT_REGEX.findall(text)
        else:
            yield [
                text[slice(*match.span())]
                for match in _SPLIT_REGEX.finditer(masked_text)
            ]


@cache
def _build_unicode_mismatch_pattern() -> str:
    """Build an RE2 character class of "#" and the alphanumerics known to `regex` but not Arrow.

    `regex` adopts new Unicode versions early. Arrow tracks the tokenizers used in model serving,
    which treat these characters as unassigned, and our token ids must match theirs.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    alnum = pa.array(
        regex.findall(r"[\p{L}\p{N}]", code_points.tobytes().decode("utf-32-le"))
    )
    return f"[#{''.join(to_python_objects(alnum.filter(pc.invert(pc.utf8_is_alnum(alnum)))))}]"


def _apply_bpe_merges(piece: bytes, ranks: Ranks, sentinel_rank: int) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair has a rank.

    Tokens are indexed by their start byte, and active tokens form a linked list. Leaf p of a
    segment tree stores rank * width + p for the pair starting at p, and each internal node stores
    its subtree's minimum. The root is the next merge, which updates three leaves: O(n log n) total.
    """
    size, get_rank = len(piece), ranks.get
    width = 1 << (size - 1).bit_length()
    sentinel_key = sentinel_rank * width
    tree = [sentinel_key] * (2 * width)
    for pos in range(size - 1):
        tree[width + pos] = get_rank(piece[pos : pos + 2], sentinel_rank) * width + pos
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))

    while tree[1] < sentinel_key:
        start = tree[1] % width
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        _update_segment_tree(tree, width + right_start, sentinel_key)
        rank = (
            get_rank(piece[start : next_pos[end]], sentinel_rank)
            if end < size
            else sentinel_rank
        )
        _update_segment_tree(tree, width + start, rank * width + start)
        if (prev_start := prev_pos[start]) >= 0:
            rank = get_rank(piece[prev_start:end], sentinel_rank)
            _update_segment_tree(tree, width + prev_start, rank * width + prev_start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _update_segment_tree(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if (sibling := tree[node ^ 1]) < value:
            value = sibling
        node >>= 1
