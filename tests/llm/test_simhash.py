import itertools
import random

import pytest
import xxhash

from editstream.llm import simhash
from editstream.llm.batches import configure_python_workers
from editstream.llm.components import find_connected_components
from editstream.llm.corpus import document_key, read_table, lookup_documents_by_key
from editstream.session import materialize
from tests.llm.support import (
    ascii_lower,
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    words_in,
)


def reference_simhash(text):
    words = words_in(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def groups_of(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def reference_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    values = [value for _, value in fingerprints]
    groups = groups_of(values, find_near_duplicate_pairs(values, 3))

    def get_min_doc_id(group):
        return min(
            (n for n, value in fingerprints if value in group and n is not None),
            default=None,
        )

    return to_sorted_tuples(
        (doc_id, value, get_min_doc_id(groups[value])) for doc_id, value in fingerprints
    )


def test_groups_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for seed in range(8):
        words = generate_text(seed, 250).split()
        for _ in range(20):
            words[rng.randrange(250)] = "changed"
            texts.append(rng.choice([str, str.title])(" ".join(words)))
    rng.shuffle(texts)
    rows = list(enumerate(texts + texts[:1] * 80))
    expected = reference_groups(rows)
    assert (
        8
        <= len({group for *_, group in expected})
        < len({value for _, value, _ in expected})
    )
    assert (
        to_sorted_tuples(simhash.find_near_duplicate_groups(documents(spark, rows)))
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(3, 10_000), (3, 40), (0, 40), (5, 200)]
)
def test_similarity_edges_preserve_connected_components(
    spark, max_distance, block_rows
):
    configure_python_workers(spark)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(150)] * 3 + [2**64 - 1] * 400
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in centres
    )
    fingerprints = {
        to_signed_int64(centre ^ mask) for centre, mask in zip(centres, flip_masks)
    }
    rows = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.build_similarity_edges(rows, max_distance, block_rows).collect()
    assert groups_of(fingerprints, edges) == groups_of(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_finds_components_of_path_and_star_graphs_across_tasks(spark):
    configure_python_workers(spark)
    edges = [(n, n + 1) for n in range(300) if n != 120] + [
        (-1, -n) for n in range(2, 200)
    ]
    rows = spark.createDataFrame(edges, "source long, target long").repartition(5)
    actual = find_connected_components(rows, task_edges=40).collect()
    nodes = set(itertools.chain(*edges))
    assert len(actual) == len(nodes)
    assert len({component for _, component in actual}) == 3
    assert groups_of(nodes, actual) == groups_of(nodes, edges)


def test_handles_edge_case_rows(odd_docs):
    assert to_sorted_tuples(
        simhash.find_near_duplicate_groups(odd_docs)
    ) == reference_groups(make_edge_case_rows())


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated = simhash.drop_near_duplicates(odd_docs.union(odd_docs))
    assert to_sorted_tuples(deduplicated) == to_sorted_tuples(
        odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 3, 4)")
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = read_table(session, sample_dir, "documents")
    matched_docs = lookup_documents_by_key(
        docs, materialize(docs.select(document_key().alias("key")))
    )
    text_shuffles, key_shuffles = 1, 1
    assert (
        get_physical_plan(matched_docs).count("Exchange")
        == text_shuffles + key_shuffles
    )


def test_handles_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
