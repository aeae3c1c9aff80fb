"""Document fingerprints made of closed syncmers (Edgar, PeerJ 2021), in native expressions.

A k-mer is a run of k symbols. It is a closed syncmer if, of the runs of s symbols inside it, the
one with the lowest hash is the first or the last. That depends on the k-mer alone, so a passage has
the same anchors in every text it occurs in; and of any k - s successive k-mers one is chosen, so
two texts that share 2k - s - 1 symbols in a row share an anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from editstream.llm.expressions import bind_once, coalesce_empty, map_sliding_windows

# Alphabets, as the pattern of one symbol. Thai, kana and Han are written without spaces, so each
# of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
WORD_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)
CHARACTER_PATTERN = r"(?s)."


def with_anchors(
    docs: DataFrame,
    text: str = "text",
    name: str = "anchors",
    k: int = 5,
    s: int = 2,
    alphabet: str = WORD_PATTERN,
) -> DataFrame:
    """Add the fingerprint of each row's whole `text` as column `name`, replacing one so named.

    It holds two parallel arrays: the `positions` (symbols before) and `hashes` of the closed
    syncmers, in text order. A text too short to have one is its own single anchor; a null text, or
    one without symbols, has none.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")

    def chosen(inner: Column) -> Column:
        closed = map_sliding_windows(inner, k - s + 1, _is_closed_syncmer)
        return array_compact(
            transform(closed, lambda is_closed, at: when(is_closed, at))
        )

    def anchors(symbols: Column, positions: Column) -> Column:
        hashes = transform(
            positions, lambda at: xxhash64(*(symbols[at + i] for i in range(k)))
        )
        too_short = (size(positions) == 0) & (size(symbols) > 0)
        whole = _build_fingerprint(array(lit(0)), array(xxhash64(symbols)))
        return when(too_short, whole).otherwise(_build_fingerprint(positions, hashes))

    def fingerprint(symbols: Column) -> Column:
        positions = bind_once(map_sliding_windows(symbols, s, xxhash64), chosen)
        return bind_once(positions, lambda bound: anchors(symbols, bound))

    symbols = regexp_extract_all(coalesce_empty(text), lit(alphabet), 0)
    hashed = transform(symbols, lambda symbol: xxhash64(symbol))
    return docs.withColumn(name, bind_once(hashed, fingerprint))


def jaccard_similarity(anchors: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' distinct anchors; 1 if neither has any."""

    def jaccard(sizes: Column) -> Column:
        left, right, either = sizes[0], sizes[1], sizes[2]
        return coalesce(try_divide(left + right - either, either), lit(1.0))

    sets = anchors.hashes, other.hashes, concat(anchors.hashes, other.hashes)
    return bind_once(array(*(size(array_distinct(hashes)) for hashes in sets)), jaccard)


def matched_positions(anchors: Column, other: Column) -> Column:
    """Where each shared anchor first occurs: (`position`, `other_position`), ordered by position.

    A copied passage shows as a run of matches whose positions differ by the same amount.
    """

    def tagged(side: Column, sign: int) -> Column:
        return zip_with(
            side.hashes,
            side.positions,
            lambda value, at: struct(
                value.alias("hash"), (sign * (at + 1)).alias("place")
            ),
        )

    # Sorting puts a hash's first place on one side (negated) next to its first on the other.
    def match(left: Column, right: Column) -> Column:
        position = -left.place - 1
        other_position = right.place - 1
        pair = struct(
            position.alias("position"), other_position.alias("other_position")
        )
        return when(
            (left.hash == right.hash) & (left.place < 0) & (right.place > 0), pair
        )

    merged = sort_array(concat(tagged(anchors, -1), tagged(other, 1)))
    return sort_array(
        array_compact(
            bind_once(merged, lambda both: map_sliding_windows(both, 2, match))
        )
    )


def digest(anchors: Column) -> Column:
    """Sixteen hex digits that stand for a whole fingerprint."""
    return lower(lpad(F.hex(xxhash64(anchors)), 16, "0"))


def _is_closed_syncmer(*inner: Column) -> Column:
    return least(inner[0], inner[-1]) == least(*inner)


def _build_fingerprint(positions: Column, hashes: Column) -> Column:
    return struct(positions.alias("positions"), hashes.alias("hashes"))
