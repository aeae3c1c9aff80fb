"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. An estimate's reliability depends on the frequency of its context, so each context
frequency bucket has its own mixture weights.

The weights are learned by expectation-maximization (EM) on leave-one-out counts: each tuning
document is removed from the counts in turn and predicted from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, pmod, xxhash64

from editstream.llm.ngram_counts import DocumentBlock, NgramCounts
from editstream.session import discarding_shuffles, materialize

# Contexts of each length are bucketed by log2 of their count. The last bucket is unbounded.
FREQUENCY_BUCKETS = 24


@dataclass(frozen=True)
class InterpolatedModel:
    """A corpus with its n-gram counts and per-bucket mixture `weights` (uniform, unigram, ...)."""

    counts: NgramCounts
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Score each corpus row, returning `doc_id`, `held_out` (excluded from training), and:

        n_tokens, n_known   token count including the end token, and how many occur in training
        train_tokens        total number of training tokens
        base_score          log10 probability under a baseline add-one unigram model
        score, perplexity   log10 probability and perplexity under this model
        """
        weights = self.weights
        uniform = 1 / (self.counts.types + 1)
        n_tokens = self.counts.tokens
        vocab_size = self.counts.types
        n_docs = self.counts.documents

        def score_block(block: DocumentBlock, counts: list[np.ndarray]) -> pa.Table:
            context_counts = [
                n_tokens,
                *(block.previous(count, n_docs) for count in counts[:-1]),
            ]
            buckets, estimates = _compute_ngram_estimates(counts, context_counts)
            mixture = sum(
                weights[buckets, n] * p for n, p in enumerate([uniform, *estimates])
            )
            log_probability = block.per_document(np.log10(mixture))
            baseline_probs = (counts[0] + 1) / (n_tokens + vocab_size + 1)
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "held_out": ~block.training,
                    "n_tokens": block.lengths,
                    "n_known": block.per_document(np.sign(counts[0])),
                    "train_tokens": np.full(len(block.lengths), n_tokens),
                    "base_score": block.per_document(np.log10(baseline_probs)),
                    "score": log_probability,
                    "perplexity": 10 ** (-log_probability / block.lengths),
                }
            )

        return self.counts.map_blocks(
            score_block,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double, perplexity double",
        )


def fit_language_model(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    tuning_folds: int = 16,
    max_iterations: int = 30,
    tolerance: float = 1e-3,
) -> InterpolatedModel:
    """Count n-grams in the `docs` (doc_id, text) where `training` is true and fit mixture weights.

    Training documents are hashed by id into `tuning_folds` folds, one of which tunes the weights.
    EM stops when an iteration gains less than `tolerance` nats per token. Buckets with no tuning
    tokens keep equal weights, and with no training documents every token has probability 1.

    Null text is treated as empty and has only the end token. A null `training` is treated as false.
    Every row is counted and scored independently, regardless of its id. Other columns are ignored.
    """
    training = coalesce(training, lit(False))
    is_tuning = training & (pmod(xxhash64("doc_id"), lit(tuning_folds)) == 0)
    flagged_docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        training.alias("training"),
        is_tuning.alias("tuning"),
    )
    counts = NgramCounts(flagged_docs, order)
    with discarding_shuffles(docs.sparkSession):
        events = materialize(_build_held_out_events(counts, order), compression="zstd")

    # Each bucket's mixture excludes orders with unseen contexts.
    max_order = np.arange((order + 1) * FREQUENCY_BUCKETS)[:, None] // FREQUENCY_BUCKETS
    weights = prior = (np.arange(order + 1) <= max_order) / (max_order + 1)
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        prev_log_likelihood = log_likelihood
        expected, log_likelihood = _run_expectation_step(
            events, weights, uniform=1 / (counts.types + 1)
        )
        weights = (expected + prior) / (expected + prior).sum(axis=1, keepdims=True)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    return InterpolatedModel(counts, weights)


def _compute_ngram_estimates(
    counts: list[np.ndarray], context_counts: list
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket, based on its longest seen context, and per-order estimates."""
    buckets = np.zeros(len(counts[0]), np.int32)
    for n, total in enumerate(context_counts, start=1):
        freq_bucket = np.minimum(np.frexp(total)[1], FREQUENCY_BUCKETS) - 1
        buckets = np.where(total > 0, n * FREQUENCY_BUCKETS + freq_bucket, buckets)
    return buckets, [
        count / np.maximum(total, 1) for count, total in zip(counts, context_counts)
    ]


def _build_held_out_events(counts: NgramCounts, order: int) -> DataFrame:
    """Compute each tuning token's `bucket` and estimates p1, p2, ... with its document held out."""
    n_tokens, n_docs = counts.tokens, counts.documents
    prob_cols = [f"p{n}" for n in range(1, order + 1)]

    def leave_one_out(block: DocumentBlock, counts: list[np.ndarray]) -> pa.Table:
        is_tuning = block.per_token(block.tuning)
        doc_indices = block.per_token(np.arange(len(block.lengths), dtype=np.uint64))[
            is_tuning
        ]
        for count, ngrams in zip(counts, block.ngrams()):
            doc_ngram_ids = np.unique(
                ngrams[is_tuning] + doc_indices, return_inverse=True
            )[1]
            count[is_tuning] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        context_counts = [
            n_tokens - block.per_token(block.lengths),
            *(block.previous(count, n_docs - 1) for count in counts[:-1]),
        ]
        buckets, estimates = _compute_ngram_estimates(
            [count[is_tuning] for count in counts],
            [total[is_tuning] for total in context_counts],
        )
        return pa.table([buckets, *estimates], ["bucket", *prob_cols])

    return counts.map_blocks(
        leave_one_out, ", ".join(["bucket int", *(f"{p} double" for p in prob_cols)])
    )


def _run_expectation_step(
    events: DataFrame, weights: np.ndarray, uniform: float
) -> tuple[np.ndarray, float]:
    """Return expected token counts per bucket and component, and the mean log-likelihood."""
    estimates = [lit(uniform), *map(col, events.columns[1:])]
    terms = [lit(weight)[col("bucket")] * p for weight, p in zip(weights.T, estimates)]
    mixture = sum(terms[1:], terms[0])
    sums = events.groupBy("bucket").agg(
        F.sum(log(mixture)), *(F.sum(p / mixture) for p in terms)
    )
    expected = np.zeros_like(weights)
    total_log_likelihood = 0.0
    for bucket, log_likelihood, *component_counts in sums.collect():
        expected[bucket] = component_counts
        total_log_likelihood += log_likelihood
    return expected, total_log_likelihood / max(expected.sum(), 1)
