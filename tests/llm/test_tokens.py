import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from editstream.llm import bpe, queries
from editstream.llm.chunks import SPLIT_PATTERN, ChunkEncoder, resolve_tokenizer_path
from editstream.llm.token_files import (
    pack_ids,
    read_token_files,
    read_token_range,
    unpack_ids,
    write_token_files,
)
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER_FILE)


def generate_edge_case_texts(count):
    rng = random.Random(0)
    parts = [
        *"    \n\n\t\r'''.,!-09aaAsté漢😀\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301²"
    ]
    parts += ["'ll", "'re", "the", "ing", "<|endoftext|>", "…", "«"]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(count)]


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encoded]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_chunked_encoding_matches_tiktoken(name):
    ranks = bpe.read_ranks(resolve_tokenizer_path(name))
    texts = (
        generate_edge_case_texts(6000)
        + ["a" * n for n in range(40)]
        + [generate_text(0, 900).replace(" ", "")]
    )
    encoder = ChunkEncoder(
        lambda chunks: bpe.encode_all(ranks, chunks), memo_bytes=200_000
    )
    batches = (
        pa.array(texts).slice(offset, 100) for offset in range(0, len(texts), 100)
    )
    actual = [ids for batch in batches for ids in encoder(batch).to_pylist()]
    assert actual == list(map(make_tiktoken_encoder(ranks).encode_ordinary, texts))


def test_unicode_pretokenization_matches_tiktoken():
    # With these ranks, the token IDs reveal whether a pre-token boundary falls between each
    # character and a following "a", "1" or "'s".
    pairs = [
        bytes([byte]) + suffix for byte in range(256) for suffix in (b"a", b"1", b"'")
    ]
    tokens = [bytes([byte]) for byte in range(256)] + pairs
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codepoint_blocks = np.r_[:0xD800, 0xE000:0x40000].reshape(-1, 64)
    texts = [
        "".join(f"{c}a{c}1{c}'s" for c in map(chr, block)) for block in codepoint_blocks
    ]
    expected = list(map(make_tiktoken_encoder(ranks).encode_ordinary, texts))
    actual = bpe.encode_all(ranks, pa.array(texts)).to_pylist()
    assert [
        text[0]
        for text, ids, expected_ids in zip(texts, actual, expected)
        if ids != expected_ids
    ] == []


def test_equal_ranks_merge_leftmost_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}
    merged = bpe.encode_all(ranks, pa.array(["aaa", "aaab", "aab"]))
    assert merged.to_pylist() == [[2, 0], [2, 3], [2, 1]]


def test_edge_case_rows_and_empty_input_round_trip(odd_docs, no_docs, ranks):
    encode = make_tiktoken_encoder(ranks).encode_ordinary
    expected = [
        (n, encode(text or ""), (text or "").encode())
        for n, text, _ in make_edge_case_rows()
    ]
    decoded = bpe.decode_tokens(bpe.encode_texts(odd_docs, ranks), ranks)
    assert to_sorted_tuples(
        decoded.select("doc_id", "token_ids", "decoded")
    ) == to_sorted_tuples(expected)
    assert bpe.decode_tokens(bpe.encode_texts(no_docs, ranks), ranks).collect() == []


def test_encode_and_decode_matches_separate_steps_and_encodes_once(
    odd_docs, no_docs, ranks
):
    result = bpe.encode_and_decode(odd_docs, ranks)
    assert get_physical_plan(result).count("round_trip(") == 1
    assert to_sorted_tuples(result) == to_sorted_tuples(
        bpe.decode_tokens(bpe.encode_texts(odd_docs, ranks), ranks)
    )
    assert bpe.encode_and_decode(no_docs, ranks).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    sequences = [([64],), ([64, 60_000],), ([-1],), (None,), ([None],), ([],)]
    decoded = bpe.decode_tokens(
        spark.createDataFrame(sequences, "token_ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded.collect()] == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


@pytest.mark.parametrize("bits", [1, 5, 8, 15, 16, 17, 31])
def test_bit_packing_is_dense_and_allows_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 101)
    payload = pack_ids(ids, bits)
    packed_int = sum(
        int(value) << bits * position for position, value in enumerate(ids)
    )
    assert payload == packed_int.to_bytes(-(-101 * bits // 8), "little")
    for start, stop in [(0, 101), (3, 4), (50, 50), (93, 101)]:
        assert (
            unpack_ids(payload, bits, start, stop).tolist() == ids[start:stop].tolist()
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_preserve_token_order(spark, tmp_path, name):
    texts = generate_edge_case_texts(2000)
    path = str(tmp_path)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_files(
        documents(session, enumerate(texts)), path, resolve_tokenizer_path(name), 2, 500
    )
    assert spark.read.parquet(f"{path}/shards").count() > 1

    ids = reference_token_ids(resolve_tokenizer_path(name), texts)
    expected = list(
        zip(range(len(ids)), itertools.accumulate(map(len, ids), initial=0), ids)
    )
    assert to_sorted_tuples(read_token_files(spark, path)) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        read_token_files(spark, path, doc_ids=(700, 705))
    ) == to_sorted_tuples(expected[700:706])
    token_slices = [
        row.token_ids
        for row in sorted(read_token_range(spark, path, 999, 20_001).collect())
    ]
    assert (
        list(itertools.chain(*token_slices)) == list(itertools.chain(*ids))[999:20_001]
    )


def test_token_files_handle_edge_case_rows(spark, odd_docs, tmp_path):
    write_token_files(odd_docs, str(tmp_path), TOKENIZER, 2)
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids, texts, _ = zip(*make_edge_case_rows())
    assert to_sorted_tuples(row[::2] for row in rows) == to_sorted_tuples(
        zip(doc_ids, reference_token_ids(TOKENIZER, texts))
    )
    assert [row.doc_id for row in rows] == [None, *sorted(filter(None, doc_ids))]
    assert all(
        a.start + len(a.token_ids) == b.start for a, b in itertools.pairwise(rows)
    )


def test_token_files_handle_empty_input(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), TOKENIZER, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_checksums_match_reference(spark, sample_dir, ranks):
    texts = dict(
        sorted(row[:2] for row in queries.read_documents(spark, sample_dir).collect())
    )
    encode = make_tiktoken_encoder(ranks).encode_ordinary

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir)
    ) == to_sorted_tuples(
        (
            doc_id,
            len(encode(text)),
            sha256(" ".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    )
    ids = reference_token_ids(TOKENIZER, texts.values())
    offsets = itertools.accumulate(map(len, ids), initial=0)
    checksums = (zlib.crc32(np.array(sequence, "<u4")) for sequence in ids)
    expected = zip(texts, offsets, map(len, ids), checksums)
    assert to_sorted_tuples(
        queries.packed_tokens(spark, sample_dir)
    ) == to_sorted_tuples(expected)
