import itertools

import pytest
import xxhash
from pyspark.sql.functions import col

from editstream.llm.syncmers import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    jaccard_similarity,
    matched_positions,
    with_anchors,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    words_in,
)


def hash_symbols(symbols):
    """Reproduce Spark's xxhash64 over a sequence of per-symbol hashes."""
    value = 42
    for symbol in symbols:
        symbol_hash = xxhash.xxh64_intdigest(symbol.encode(), 42)
        value = xxhash.xxh64_intdigest(symbol_hash.to_bytes(8, "little"), value)
    return value - (value >> 63 << 64)


def reference_syncmers(symbols, k, s):
    for i in range(len(symbols) - k + 1):
        smer_hashes = [
            hash_symbols(symbols[start : start + s])
            for start in range(i, i + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield i, hash_symbols(symbols[i : i + k])


def compare_pairs(spark, pairs):
    df = spark.createDataFrame(pairs, "text string, other string")
    anchored_pairs = with_anchors(with_anchors(df), "other", "others")
    anchor_cols = col("anchors"), col("others")
    return anchored_pairs.select(
        jaccard_similarity(*anchor_cols), matched_positions(*anchor_cols)
    ).collect()


@pytest.mark.parametrize(
    ("alphabet", "split", "k", "s"),
    [(WORD_PATTERN, words_in, 5, 2), (CHARACTER_PATTERN, list, 12, 4)],
)
def test_anchors_match_brute_force_with_bounded_gaps(spark, alphabet, split, k, s):
    texts = [generate_text(0, 400), generate_text(1, 60, vocabulary=3), "same\n" * 20]
    result = with_anchors(
        documents(spark, enumerate(texts)), k=k, s=s, alphabet=alphabet
    )
    assert not uses_python_udf(result)
    for row in result.collect():
        assert list(zip(*row.anchors)) == list(
            reference_syncmers(split(row.text), k, s)
        )
        assert max(b - a for a, b in itertools.pairwise(row.anchors.positions)) <= k - s


def test_matched_positions_locate_shifted_passage(spark):
    passage = " ".join(f"w{n}" for n in range(50))
    pair = (
        f"{generate_text(0, 30)} {passage}",
        f"{generate_text(1, 7)} {passage} {generate_text(2, 40)} {passage}",
    )
    ((similarity, matches),) = compare_pairs(spark, [pair])
    assert 0.2 < similarity < 0.6
    assert len(matches) >= 15
    assert {position - other_position for position, other_position in matches} == {23}


def test_jaccard_similarity_edge_cases(spark):
    text = generate_text(0, 99)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E64)))
    pairs = [(text, text), (None, " "), ("a b", "a b"), ("a b", "b a"), (text, None)]
    *boundary_results, overlap_result = compare_pairs(
        spark, [*pairs, (cjk_text, cjk_text[25:])]
    )
    assert [similarity for similarity, _ in boundary_results] == [1, 1, 1, 0, 0]
    assert 0.6 < overlap_result[0] < 0.9


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = with_anchors(odd_docs).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert {row.doc_id for row in rows if not row.anchors.hashes} == {2, 3, 4}
    assert max(row.anchors.positions[-1] for row in rows if row.doc_id == 7) > 29_990
    assert with_anchors(no_docs).collect() == []
