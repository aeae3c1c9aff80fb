"""Near-duplicate removal using SimHash, a byte-position inverted index and a count filter.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes for each pair; only
candidate pairs that reach this minimum have their Hamming distance verified.

A single byte has too low a cardinality to distribute the index across a cluster, so the index is
sharded by d + 1 bands of byte positions. A near-duplicate pair matches exactly in at least one
band and is therefore co-located in that band's shard, which indexes the remaining positions.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from editstream.llm.batches import (
    to_python_objects,
    configure_python_workers,
    concat_ranges,
)
from editstream.llm.components import find_connected_components, union_sets
from editstream.llm.corpus import document_key, lookup_documents_by_key
from editstream.operators.skew import salted_join
from editstream.session import broadcast_if_small, materialize

HASH_SEED = 42
FINGERPRINT_BYTES = 8

# Maximum fingerprints per shard block, and the number of rows and postings a task handles at once.
ROWS_PER_BLOCK = 20_000
ROWS_PER_TASK = 200_000
POSTINGS_PER_BATCH = 2_000_000

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the lowest
    `doc_id` in the connected component (null only if all its ids are null). Null texts and texts
    without words have fingerprint 0. Duplicate rows are preserved; other columns are dropped.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_component_representatives(fingerprints, max_distance).drop(
        "key"
    )
    joined = salted_join(fingerprints, representatives, ["fingerprint"], salt="key")
    return joined.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the lowest `doc_id`."""
    representatives = _find_component_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return lookup_documents_by_key(
        docs, representatives.filter(col("key") == col("leader"))
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes.

    Only A-Z are lowercased. A text shorter than `shingle_words` is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    )
    histogram = np.bincount(
        (hash_bytes + np.arange(FINGERPRINT_BYTES) * 256).ravel(),
        minlength=FINGERPRINT_BYTES * 256,
    )
    bit_counts = histogram.reshape(FINGERPRINT_BYTES, 256) @ _BYTE_TO_BITS
    return (
        np.packbits(2 * bit_counts > len(hash_bytes), bitorder="little")
        .view("<i8")
        .item()
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Build (`source`, `target`) edges between distinct fingerprints within `max_distance`.

    Each task reduces its pairs to a spanning forest, which preserves the connected components
    while emitting few edges for dense groups.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be between 0 and 5")
    bands = [
        band.tolist()
        for band in np.array_split(range(FINGERPRINT_BYTES), max(max_distance + 1, 2))
    ]

    def build_spanning_forest(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = rows["fingerprint"].to_numpy()
        roots = np.arange(len(hashes))
        band = bands[key[0].as_py()]
        for left, right in _iter_near_duplicate_pairs(
            hashes, rows["tile"].to_numpy(), band, max_distance
        ):
            union_sets(roots, left, right)
        is_non_root = hashes != hashes[roots]
        return pa.table(
            {"source": hashes[is_non_root], "target": hashes[roots[is_non_root]]}
        )

    tiles = _assign_tiles(fingerprints, bands, block_rows)
    num_tasks = tiles.count() // (len(bands) * ROWS_PER_TASK) + 1
    grouped = tiles.withColumn("task", pmod("tile", lit(num_tasks))).groupBy(
        "band", "task"
    )
    return grouped.applyInArrow(build_spanning_forest, "source long, target long")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    configure_python_workers(docs.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = to_python_objects(texts.fill_null("").cast(pa.binary()))
        return pa.array([simhash(text, shingle_words) for text in encoded], pa.int64())

    fingerprints = docs.select(
        document_key().alias("key"), simhash_udf("text").alias("fingerprint")
    )
    return materialize(fingerprints)


def _min_document_key(key_col: str) -> Column:
    """Aggregate to the minimum document key, preferring keys with a non-null `doc_id`."""
    return coalesce(
        F.min(when(col(key_col).doc_id.isNotNull(), col(key_col))), F.min(key_col)
    )


def _find_component_representatives(rows: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint`, its minimum `key` and its component's (`leader`)."""
    distinct = materialize(
        rows.groupBy("fingerprint").agg(_min_document_key("key").alias("key"))
    )
    components = find_connected_components(
        build_similarity_edges(distinct, max_distance)
    )
    members = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = members.groupBy("component").agg(
        _min_document_key("key").alias("leader")
    )
    assignments = salted_join(
        members, representatives, ["component"], salt="fingerprint"
    )
    joined = distinct.join(
        assignments.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined.withColumn("leader", coalesce("leader", "key"))


def _assign_tiles(
    fingerprints: DataFrame, bands: Sequence[Sequence[int]], block_rows: int
) -> DataFrame:
    """Assign each fingerprint to one shard per `band`, and split shards into bounded `tile`s.

    A shard with at most `block_rows` rows is a single tile. Larger shards are hash-partitioned
    into blocks, and each pair of blocks forms a tile, so no candidate pair is missed.
    """
    masks = np.array(
        [[255 * (pos in band) for pos in range(FINGERPRINT_BYTES)] for band in bands],
        np.uint8,
    )
    shard_keys = (
        col("fingerprint").bitwiseAND(mask)
        for mask in masks.view("<i8").ravel().tolist()
    )
    sharded = fingerprints.select(
        "fingerprint", posexplode(array(*shard_keys)).alias("band", "shard")
    )
    block_counts = sharded.groupBy("band", "shard").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    large_shards = broadcast_if_small(
        block_counts.filter(col("blocks") > 1), max_rows=len(bands) * 2**16
    )
    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    tile_id = xxhash64("shard", least(block_id, "other"), greatest(block_id, "other"))
    return (
        sharded.join(large_shards, ["band", "shard"], "left")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select("band", tile_id.alias("tile"), "fingerprint")
    )


class _InvertedIndex:
    """Inverted index for one byte position, with an ascending posting list of items per key."""

    def __init__(self, keys: np.ndarray):
        self._items = np.argsort(keys, kind="stable")
        self._next = np.argsort(self._items) + 1
        self.later = np.searchsorted(keys[self._items], keys, side="right") - self._next

    def pairs(self, probes: np.ndarray) -> np.ndarray:
        """Pair each probe with later items in its posting list, as probe * num_items + item."""
        candidates = self._items[concat_ranges(self._next[probes], self.later[probes])]
        return np.repeat(probes, self.later[probes]) * len(self._items) + candidates


def _iter_near_duplicate_pairs(
    fingerprints: np.ndarray, tiles: np.ndarray, band: Sequence[int], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's near-duplicate pairs in bounded batches, as indexes into `fingerprints`."""
    hash_bytes = (
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    )
    tile_keys = np.unique(tiles, return_inverse=True)[1] * 256
    indexes = [
        _InvertedIndex(tile_keys + hash_bytes[:, pos])
        for pos in range(FINGERPRINT_BYTES)
        if pos not in band
    ]
    cumulative_postings = np.cumsum(sum(index.later for index in indexes))
    split_points = np.searchsorted(
        cumulative_postings,
        np.arange(POSTINGS_PER_BATCH, cumulative_postings[-1], POSTINGS_PER_BATCH),
    )
    for probes in np.split(np.arange(len(fingerprints)), split_points):
        candidates = np.concatenate([index.pairs(probes) for index in indexes])
        pairs, match_counts = np.unique(candidates, return_counts=True)
        left, right = np.divmod(
            pairs[match_counts + len(band) >= FINGERPRINT_BYTES - max_distance],
            len(fingerprints),
        )
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        yield left[distance <= max_distance], right[distance <= max_distance]
