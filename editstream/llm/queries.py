"""Queries that apply the corpus operators to the tables in a data directory.

Large outputs (spans, token IDs) are reported as digests so that runs are cheap to compare.
The SQL statements are independent DuckDB reference implementations of the matching queries.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from editstream.llm import bpe, pii, quality
from editstream.llm.batches import get_list_lengths, flatten_lists
from editstream.llm.chat import TURNS_PER_PART, format_conversations
from editstream.llm.chunks import resolve_tokenizer_path
from editstream.llm.corpus import read_documents, read_table
from editstream.llm.language_model import fit_language_model
from editstream.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from editstream.llm.simhash import find_near_duplicate_groups
from editstream.llm.token_files import map_token_files, write_token_files
from editstream.llm.toxicity import ToxicityModel, fit_toxicity
from editstream.session import create_work_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents, holding out one of five folds."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights 1, 2, 3, 1, ... assigned in name order."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one, formatted for training."""
    formatted_df = format_conversations(read_table(spark, data_dir, "conversations"))
    spans = transform(
        "trained_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return formatted_df.withColumn("trained_spans", array_join(spans, ","))


MAXIMAL_CONVERSATIONS_SQL = f"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), placed AS (
    SELECT *, greatest(turn, 0) // {TURNS_PER_PART} AS part,
        '<|im_start|>' || role || chr(10) AS header, text || '<|im_end|>' || chr(10) AS body,
        sha256(length(role) || ':' || role || ':' || text) AS digest,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, digest) AS place
    FROM turns
), logged AS (
    SELECT conv_id, list(digest ORDER BY place) AS history FROM placed GROUP BY conv_id
), prefixes AS (
    SELECT history[:n] AS history FROM logged, unnest(range(1, len(history))) AS lengths(n)
), maximal AS (
    SELECT min(conv_id) AS conv_id, len(history) AS n_turns, count(*) AS n_copies
    FROM logged ANTI JOIN prefixes USING (history) GROUP BY history
), measured AS (
    SELECT *, sum(length(header || body)) OVER (PARTITION BY conv_id, part ORDER BY place) AS stop
    FROM placed JOIN maximal USING (conv_id)
)
SELECT conv_id, part, n_turns, n_copies, string_agg(header || body, '' ORDER BY place) AS text,
    coalesce(string_agg((stop - length(body)) || ':' || stop, ',' ORDER BY place)
        FILTER (role = 'assistant'), '') AS trained_spans
FROM measured GROUP BY conv_id, part, n_turns, n_copies
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, plus counts and a digest for base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    decimal_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.encode_and_decode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed token files, then read them back and summarize each document."""

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = get_list_lengths(batch["token_ids"]).astype(np.int64)
        ids_by_doc = np.split(
            flatten_lists(batch["token_ids"]).astype("<u4"), np.cumsum(lengths)[:-1]
        )
        stats = {"n_tokens": lengths, "ids_crc32": list(map(zlib.crc32, ids_by_doc))}
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "start": batch["start"], **stats}
        )

    path = create_work_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_token_files(spark, path, summarize_batch, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter flags and a digest of its cleaned text."""
    quality_df = quality.evaluate_quality(read_documents(spark, data_dir))
    return quality_df.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )


QUALITY_VERDICTS_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM docs
), repeats AS (
    SELECT doc, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc, run) > 1),
        range(8) AS steps(step)
    GROUP BY doc
), lines AS (
    SELECT doc, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc, string_split(body, chr(10)) AS parts FROM docs)
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY doc, line ORDER BY place) > 1 AS again,
        greatest(len(regexp_extract_all(line, $re${quality.MENU_SEPARATOR_PATTERN}$re$)),
            len(regexp_extract_all(line, $re${quality.PUNCTUATION_RUN_PATTERN}$re$))) AS marks,
        again OR marks > 1 AND 100 * marks > 20 * len(string_split(line, ' '))
            OR NOT regexp_matches(line, $re${quality.SENTENCE_END_PATTERN}$re$)
            OR length(line) <= 200
                AND regexp_matches(lower(line), '{"|".join(quality.BOILERPLATE_PHRASES)}') AS removed
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), cleaned AS (
    SELECT doc, count_if(again) AS again, sum(length(line)) AS line_chars,
        sum(length(line)) FILTER (removed) AS lost,
        string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed) AS clean_text
    FROM judged GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(again, 0)::BIGINT AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(lost, 0) <= 50 * line_chars AS kept,
    coalesce(lost, 0)::BIGINT AS lost_chars, sha256(coalesce(clean_text, '')) AS clean_sha256
FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN cleaned USING (doc)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count."""
    return build_default_mix(read_documents(spark, data_dir)).shares()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    return fit_language_model(
        read_documents(spark, data_dir), training=~_in_fold(2, 7)
    ).scores()
