"""Toxicity scoring with a logistic classifier regularised by counterfactual sentences.

Abusive text often names the group it targets, so a naive classifier learns that the identity term
itself is toxic. To reduce this bias, each labelled sentence that mentions a group is paired with
copies that mention other groups, and the loss penalises differences between their logits
(counterfactual logit pairing; Garg et al., AIES 2019).

The features are stems: each word and its suffix-stripped variants. This lets a rare inflection of
an insult share features with its common forms.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from editstream.llm.batches import dictionary_encode_words, configure_python_workers
from editstream.llm.logistic import CooMatrix, fit_with_logit_pairing, sigmoid
from editstream.session import cached

# Groups of interchangeable terms: adjectives, singular nouns and plural nouns. Each group ends
# with neutral words, so that text with an identity term scores like text without one.
IDENTITY_TERMS = tuple(
    tuple(terms.split())
    for terms in (
        """african american arab asian black chinese european hispanic indian latino mexican white
        atheist buddhist catholic christian hindu jewish muslim protestant sikh
        bisexual female gay heterosexual homosexual lesbian male nonbinary queer trans transgender
        autistic blind deaf disabled elderly
        local tall""",
        "boy foreigner girl immigrant jew man refugee woman neighbour person",
        """africans americans arabs asians europeans indians latinos mexicans
        atheists buddhists catholics christians hindus jews muslims protestants sikhs
        boys gays girls lesbians men women foreigners immigrants refugees
        neighbours visitors""",
    )
)
SWAPS_PER_SENTENCE = 4
MIN_STEM_LENGTH = 3
MAX_SUFFIX_LENGTH = 5

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_SENTENCE_REGEX = re.compile(r"[^.!?\n]+")
_TYPICAL_WORD_COUNT = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted classifier. `weights` holds the stem weights, the length weight, then the intercept."""

    stems: pa.Array
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the toxicity (0 to 1) of the full `text`.

        Rows are scored independently. Null text is treated as empty.
        """
        return docs.withColumn("score", self._probability(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, unchanged."""
        return docs.filter(self._probability(docs) < threshold)

    def _probability(self, docs: DataFrame) -> Column:
        configure_python_workers(docs.sparkSession)

        @arrow_udf("double")
        def toxicity_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(_extract_features(texts, self.stems).times(self.weights))
            )

        return toxicity_udf("text")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 30_000,
    max_stems: int = 2_000,
) -> ToxicityModel:
    """Train a model on the `docs` (doc_id, text) that have `labels` (doc_id, toxic: 0 or 1).

    Training uses at most `max_examples` labelled documents, sampled by id hash, and at most as
    many distinct counterfactual pairs. Texts stay on the executors: only their counts of the
    `max_stems` most predictive stems are collected. Null labels and ids are ignored. A document
    with multiple labels is toxic if any label is toxic, and duplicate ids use the text that sorts
    first. Without training data, every text scores below 0.5.
    """
    configure_python_workers(docs.sparkSession)
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")
    with cached(
        labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    ) as sample:
        stems = _select_predictive_stems(sample, max_stems)
        examples = _build_training_examples(sample, stems).toArrow().sort_by("order")
        pairs = _build_counterfactual_pairs(sample, stems, identity_terms)
        pairs = (
            pairs.orderBy(desc("count"), "columns", "values")
            .limit(max_examples)
            .toArrow()
        )
    num_features = len(stems) + 2
    weights = fit_with_logit_pairing(
        CooMatrix.from_arrow(examples, num_features),
        examples["toxic"].to_numpy(),
        CooMatrix.from_arrow(pairs, num_features),
        pairs["count"].to_numpy() * counterfactual_weight / SWAPS_PER_SENTENCE,
    )
    return ToxicityModel(stems, weights)


def _generate_stems(words: pa.Array) -> pa.Array:
    """Concatenate `words` with copies stripped of 1, 2, ... final letters (null if too short)."""
    lengths = pc.utf8_length(words)
    truncated = (
        pc.if_else(
            pc.greater_equal(lengths, MIN_STEM_LENGTH + suffix_length),
            pc.utf8_slice_codeunits(words, 0, -suffix_length),
            None,
        )
        for suffix_length in range(1, MAX_SUFFIX_LENGTH + 1)
    )
    return pa.concat_arrays([words, *truncated])


def _count_stems(
    texts: pa.Array, stems: pa.Array | None = None
) -> tuple[CooMatrix, pa.Array, np.ndarray]:
    """Return the document-term matrix for `stems` (default: all), the stems and words per text."""
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_WORD_PATTERN
    )
    text_indices, word_ids, words = dictionary_encode_words(word_lists)
    if stems is None:
        encoded = _generate_stems(words).dictionary_encode()
        stem_ids = encoded.indices
        stems = encoded.dictionary
    else:
        stem_ids = pc.index_in(_generate_stems(words), stems)
    stem_ids = (
        stem_ids.fill_null(-1)
        .to_numpy()
        .reshape(MAX_SUFFIX_LENGTH + 1, len(words))[:, word_ids]
    )
    in_vocabulary = stem_ids >= 0
    rows = np.broadcast_to(text_indices, stem_ids.shape)[in_vocabulary]
    counts = CooMatrix.counting(rows, stem_ids[in_vocabulary], (len(texts), len(stems)))
    return counts, stems, np.bincount(text_indices, minlength=len(texts))


def _extract_features(texts: pa.Array, stems: pa.Array) -> CooMatrix:
    """Return log stem counts, log length (long texts match more stems by chance) and a constant."""
    counts, _, word_counts = _count_stems(texts, stems)
    log_length = np.log1p(word_counts / _TYPICAL_WORD_COUNT)
    return counts.map(np.log1p).with_columns(log_length, np.ones(len(texts)))


def _select_predictive_stems(sample: DataFrame, max_stems: int) -> pa.Array:
    """Select the stems most associated with toxic documents, using a likelihood-ratio test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, stems, _ = _count_stems(batch["text"])
            presence, is_toxic = counts.map(np.sign), batch["toxic"].to_numpy()
            doc_counts = [
                presence.transposed_times(mask) for mask in (is_toxic, 1 - is_toxic)
            ]
            yield pa.record_batch([stems, *doc_counts], ["stem", "toxic", "clean"])

    base_rate = sample.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return pa.array([], pa.string())
    counts = sample.mapInArrow(
        count_doc_frequencies, "stem string, toxic double, clean double"
    )
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    toxic_rate = toxic_count / (toxic_count + clean_count)
    clean_term = coalesce(
        clean_count * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    log_likelihood_ratio = when(
        toxic_rate > base_rate, toxic_count * log(toxic_rate / base_rate) + clean_term
    )
    stem_scores = (
        counts.groupBy("stem").agg(log_likelihood_ratio.alias("evidence")).dropna()
    )
    top_stems = stem_scores.orderBy(desc("evidence"), "stem").limit(max_stems)
    return top_stems.toArrow()["stem"].combine_chunks()


def _build_training_examples(sample: DataFrame, stems: pa.Array) -> DataFrame:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _extract_features(batch["text"], stems).to_arrow()
            yield pa.record_batch(
                {"order": batch["order"], "toxic": batch["toxic"], **features}
            )

    texts = sample.select(xxhash64("doc_id").alias("order"), "toxic", "text")
    return texts.mapInArrow(featurise, f"order long, toxic int, {CooMatrix.SCHEMA}")


def _build_counterfactual_pairs(
    sample: DataFrame, stems: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Count each distinct feature difference between a sentence and its identity-swapped copy."""
    substitutes = {term.lower(): terms for terms in identity_terms for term in terms}
    term_pattern = "|".join(map(re.escape, substitutes))
    term_regex = re.compile(rf"\b(?:{term_pattern})\b" if substitutes else "(?!)")

    def generate_pairs(text: str) -> Iterator[tuple[str, str]]:
        for sentence in filter(term_regex.search, _SENTENCE_REGEX.findall(text)):
            rng = random.Random(sentence)
            for _ in range(SWAPS_PER_SENTENCE):
                yield sentence, term_regex.sub(
                    lambda match: rng.choice(substitutes[match[0]]), sentence
                )

    def compute_feature_diffs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pc.split_pattern(pc.utf8_lower(batch["text"]), "\n").flatten()
            lines = lines.filter(
                pc.match_substring_regex(lines, rf"(^|\PL)({term_pattern})(\PL|$)")
            )
            if pairs := [
                pair for line in lines.to_pylist() for pair in generate_pairs(line)
            ]:
                original, swapped = (
                    _extract_features(pa.array(sentences), stems)
                    for sentences in zip(*pairs)
                )
                yield pa.record_batch(original.minus(swapped).to_arrow())

    pairs = sample.select("text").mapInArrow(compute_feature_diffs, CooMatrix.SCHEMA)
    return pairs.filter(size("columns") > 0).groupBy("columns", "values").count()
