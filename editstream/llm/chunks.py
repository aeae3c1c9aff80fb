"""Cached byte-level BPE tokenization that encodes each distinct word in a batch once.

The tokenizer first splits text by `SPLIT_PATTERN` and never merges across those boundaries. Text
can therefore be chunked at any guaranteed split point, and most chunks are cache hits.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from editstream.llm.batches import (
    to_list_array,
    to_python_objects,
    get_list_lengths,
    lengths_to_offsets,
    flatten_lists,
)

# Pre-tokenization pattern for the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHE_BYTES = 160 * 1024**2
_ENTRY_OVERHEAD_BYTES = 110

# UTF-8 lead bytes of all whitespace characters. U+3000 is the highest whitespace code point.
_WHITESPACE_CHARS = filter(str.isspace, map(chr, range(0x3001)))
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    range(256), [char.encode()[0] for char in _WHITESPACE_CHARS]
)

Encoder = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


class ChunkEncoder:
    """Encodes texts with `encode_chunks`, caching up to roughly `memo_bytes` of results.

    When broadcast, each Python worker reuses one cache across its tasks.
    """

    def __init__(self, encode_chunks: Encoder, memo_bytes: int = MAX_CACHE_BYTES):
        self._encode_chunks = encode_chunks
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = memo_bytes
        self._used_bytes = 0
        self._when_half_full = 0, 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null text."""
        offsets, data = _get_binary_buffers(texts.fill_null(""))
        is_boundary = _find_guaranteed_splits(offsets, data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = _build_binary_array(boundaries, data).dictionary_encode()
        id_offsets, ids = _get_binary_buffers(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return to_list_array(
            id_offsets[np.searchsorted(boundaries, offsets)] // 4, ids.view(np.int32)
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as packed int32 bytes, encoding any cache misses."""
        cached = pa.array(
            list(map(self._memo.get, to_python_objects(chunks))), pa.large_binary()
        )
        misses = chunks.filter(cached.is_null())
        ids = self._encode_chunks(misses.cast(pa.large_string()))
        packed_ids = _build_binary_array(
            4 * lengths_to_offsets(get_list_lengths(ids)), flatten_lists(ids)
        )
        self._remember(misses, packed_ids)
        return pc.replace_with_mask(cached, cached.is_null(), packed_ids)

    def _remember(self, chunks: pa.Array, packed_ids: pa.Array) -> None:
        """Cache encoded chunks. When full, evict the newer half, as frequent chunks appear early."""
        self._memo.update(zip(to_python_objects(chunks), to_python_objects(packed_ids)))
        self._used_bytes += (
            chunks.nbytes + packed_ids.nbytes + len(chunks) * _ENTRY_OVERHEAD_BYTES
        )
        if self._used_bytes <= self._memo_bytes // 2:
            self._when_half_full = len(self._memo), self._used_bytes
        elif self._used_bytes > self._memo_bytes:
            n_entries, self._used_bytes = self._when_half_full
            self._memo = dict(itertools.islice(self._memo.items(), n_entries))


def merge_adjacent_chunks(chunks: pa.Array, max_chunks: int = 256) -> pa.Array:
    """Concatenate up to `max_chunks` adjacent chunks wherever a split between them is guaranteed."""
    offsets, data = _get_binary_buffers(chunks)
    keep_boundary = ~_find_guaranteed_splits(offsets, data)[offsets]
    keep_boundary[::max_chunks] = True
    return _build_binary_array(offsets[keep_boundary], data).cast(pa.large_string())


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's offsets, rebased to zero, and its data buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _find_guaranteed_splits(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions in concatenated texts where `SPLIT_PATTERN` must split.

    A split is guaranteed before a space not followed by whitespace, and between an ASCII letter
    and a following ASCII non-letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE.take(data[1:])
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    # The lookahead is invalid at a text's last byte, since the next byte belongs to another text.
    is_split[offsets - 1] = False
    return is_split
