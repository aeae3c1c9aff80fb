import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from editstream.llm.language_model import fit_language_model
from editstream.llm.ngram_counts import NgramCounts
from editstream.llm.queries import language_model_scores
from tests.llm.support import (
    ascii_lower,
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
    words_in,
)


def trigrams(text):
    tokens = [" start", " start", *words_in(ascii_lower(text)), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts):
    """Return the n-gram counts and context counts for the given texts."""
    ngrams = [
        trigram[n:] for text in texts for trigram in trigrams(text) for n in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def events(text, counts, uniform_prob):
    """Yield each token's bucket and probability estimates up to the longest observed context."""
    ngrams, contexts = counts
    for trigram in trigrams(text):
        seen = [trigram[n:] for n in (2, 1, 0) if contexts[trigram[n:-1]]]
        bucket = len(seen), contexts[seen[-1][:-1]].bit_length()
        yield bucket, np.array(
            [uniform_prob, *(ngrams[ngram] / contexts[ngram[:-1]] for ngram in seen)]
        )


def reference_scores(texts, train_texts, iterations):
    uniform_prob = 1 / (
        len({trigram[2] for text in train_texts for trigram in trigrams(text)}) + 1
    )
    held_out = defaultdict(list)
    for n, text in enumerate(train_texts):
        for bucket, estimates in events(
            text, count(train_texts[:n] + train_texts[n + 1 :]), uniform_prob
        ):
            held_out[bucket].append(estimates)

    def fit_weights(bucket):
        weights = prior = np.full(bucket[0] + 1, 1 / (bucket[0] + 1))
        for _ in range(iterations):
            expected_counts = prior + sum(
                weights * p / (weights @ p) for p in held_out[bucket]
            )
            weights = expected_counts / expected_counts.sum()
        return weights

    doc_events = [
        list(events(text, count(train_texts), uniform_prob)) for text in texts
    ]
    weights = {
        bucket: fit_weights(bucket)
        for bucket in {b for doc in doc_events for b, _ in doc}
    }
    return [
        sum(math.log10(weights[bucket] @ p) for bucket, p in doc) for doc in doc_events
    ]


def test_scores_match_brute_force(spark):
    texts = [
        generate_text(n % 35, 3 + n % 35 * 2, vocabulary=40) for n in range(40)
    ] + ["Unseen É", None]
    docs = documents(spark, enumerate(texts))
    is_training = col("doc_id") % 4 != 0
    model = fit_language_model(
        docs, is_training, tuning_folds=1, max_iterations=3, tolerance=-1
    )
    actual = [row.score for row in model.scores().orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        reference_scores(texts, [t for n, t in enumerate(texts) if n % 4], 3)
    )


def test_counts_are_aggregated_across_blocks_and_shards(spark):
    texts = [generate_text(n, 200) for n in range(30)] + ["the the the"] * 50
    docs = documents(spark, enumerate(texts), partitions=6)
    counts = NgramCounts(
        docs.selectExpr("*", "true AS training", "false AS tuning"), 3, 300
    )
    actual = counts.map_blocks(
        lambda _, n: pa.table(n, ["a", "b", "c"]), "a long, b long, c long"
    )
    ngrams, _ = count(texts)
    expected = (
        [ngrams[trigram[n:]] for n in (2, 1, 0)]
        for text in texts
        for trigram in trigrams(text)
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert counts.types == sum(len(ngram) == 1 for ngram in ngrams)


def test_baseline_metrics_for_edge_case_rows(odd_docs):
    rows = [
        (doc_id, [trigram[2] for trigram in trigrams(text)])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    counts = Counter(
        token for doc_id, tokens in rows if (doc_id or 9) < 7 for token in tokens
    )
    total = counts.total()

    def compute_metrics(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        return (
            doc_id,
            (doc_id or 9) >= 7,
            len(tokens),
            n_in_vocab,
            total,
            round(base_score, 4),
        )

    scores = fit_language_model(odd_docs, col("doc_id") < 7).scores().collect()
    assert to_sorted_tuples(
        (*row[:5], round(row[5], 4)) for row in scores
    ) == to_sorted_tuples(compute_metrics(*r) for r in rows)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_handles_empty_training_set(spark, no_docs):
    assert fit_language_model(no_docs, lit(True)).scores().collect() == []
    untrained = fit_language_model(documents(spark, [(1, "a b")]), lit(False))
    assert to_sorted_tuples(untrained.scores()) == [(1, True, 3, 0, 0, 0, 0, 1)]


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out")
    model_score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert model_score > base_score
