import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from editstream.llm.mixing import assign_cyclic_weights, mix_sources
from editstream.llm.queries import build_default_mix
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    uses_python_udf,
)


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def reference_targets(sizes, weights, budget):
    targets, weights = {}, dict(weights)
    while weights:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 400 + ["Mid"] * 150 + ["rare"] * 5 + ["small"] * 35 + [None] * 60
    )
    return [(n, "w " * rng.randint(1, 30), source) for n, source in enumerate(sources)]


def test_mix_matches_reference_schedule_regardless_of_partitioning(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    mix = build_default_mix(documents(session, rows[::-1], partitions=7))
    assert not uses_python_udf(mix.shares())
    docs = mix.documents.orderBy(xxhash64(lit(0), "key")).collect()
    sizes = Counter()
    budget = sum(len(text.split()) for _, text, _ in rows)
    copies = []
    for key, source, size, source_size, target in docs:
        sizes[source] += size
        copies += (
            ((n * source_size + sizes[source]) / target, key, n, size) for n in range(3)
        )
    weights = {"Mid": 1, "hot": 2, "rare": 3, "small": 1, None: 2}
    targets = reference_targets(sizes, weights, budget)
    assert {row.source: row.target for row in docs} == pytest.approx(targets)
    assert {row.source: row.source_size for row in docs} == sizes

    cumulative_size, expected = 0, []
    for finish_time, key, epoch, size in sorted(copies):
        if (cumulative_size := cumulative_size + size) <= budget:
            expected.append((key, epoch, finish_time, cumulative_size - size))
    assert to_sorted_tuples(mix.schedule) == to_sorted_tuples(expected)
    sampled_sizes = dict(mix.shares().groupBy("source").sum("taken").collect())
    assert sampled_sizes == pytest.approx(targets, abs=30)
    assert to_sorted_tuples(mix.shares()) == to_sorted_tuples(
        build_default_mix(documents(spark, rows)).shares()
    )


def test_excess_budget_repeats_weighted_sources_for_max_epochs(spark, rows):
    weights = make_weights_df(
        spark, {"rare": 0.5, "small": 2.0, "hot": 0.0, "absent": 1.0}
    )
    docs = documents(spark, rows)
    mixed = mix_sources(docs, weights, budget=10**9, max_epochs=2).take_from(docs)
    assert dict(mixed.groupBy("source").count().collect()) == {"rare": 10, "small": 70}


def test_output_files_preserve_schedule_order(spark, rows, tmp_path):
    docs = documents(spark, rows)
    mix = build_default_mix(docs)
    mix.take_from(docs).write.parquet(str(tmp_path / "mixed"))
    scheduled_ids = [row.key.doc_id for row in mix.schedule.orderBy("start").collect()]
    ids_per_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in tmp_path.glob("mixed/*.parquet")
    ]
    assert sum(map(len, ids_per_file)) == len(scheduled_ids)
    for written_ids in ids_per_file:
        assert written_ids == [
            doc_id for doc_id in scheduled_ids if doc_id in written_ids
        ]


def test_handles_edge_case_rows(odd_docs):
    weights = dict(assign_cyclic_weights(odd_docs, (1, 2, 3)).collect())
    assert weights == {"": 1, "Web": 2, "books": 3, "web": 1, None: 2}
    mix = build_default_mix(odd_docs)
    shares = mix.shares().collect()
    assert len(shares) == len(set(make_edge_case_rows()))
    assert {(row.size, row.copies) for row in shares if row.doc_id in (2, 3, 4)} == {
        (0, 0)
    }
    mixed = to_sorted_tuples(mix.take_from(odd_docs))
    assert set(mixed) <= set(to_sorted_tuples(odd_docs))
    assert len(mixed) == sum(row.copies for row in shares) > 0


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert build_default_mix(no_docs).shares().collect() == []
    assert to_sorted_tuples(
        build_default_mix(documents(spark, [(1, None)])).shares()
    ) == [(1, 0, 0, 0, 0, 0, "web")]
