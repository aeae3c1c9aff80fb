"""Training data pipeline: filter, deduplicate, mask, mix and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from editstream.llm.bpe import encode_and_decode, read_ranks
from editstream.llm.chunks import resolve_tokenizer_path
from editstream.llm.corpus import read_documents
from editstream.llm.expressions import coalesce_empty
from editstream.llm.pii import mask_pii
from editstream.llm.queries import RANKS_FILE, build_default_mix, train_toxicity_model
from editstream.llm.simhash import drop_near_duplicates
from editstream.session import discarding_shuffles, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`.

    Each row is classified independently. Null text is treated as an empty string.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest ID. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Nulls are preserved."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times.

    Duplicate rows count as one document, and texts with no words are never sampled.
    """
    return build_default_mix(docs).take_from(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs (empty for null text) and whether they decode to the input."""
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE))
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_private),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with discarding_shuffles(spark):
            docs = materialize(result)
    return docs
