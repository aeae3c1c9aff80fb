"""Merge poll responses from per-wiki landing directories into a single log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, first, lit

from editstream.functions.fields import language_to_wiki
from editstream.functions.times import HOUR, time_bucket_index
from editstream.operators.sequences import KeyedSequences
from editstream.session import apply_required_settings
from editstream.sources.polls import PAGE_SCHEMA, union_feeds


def merge_feeds(
    spark: SparkSession, feed_dirs: Mapping[str, str], target_dir: str
) -> DataFrame:
    """Merge the responses in `feed_dirs` (one per language) into a new directory and read it back.

    The output is readable by the poll ingest job. Responses are deduplicated and failed ones are
    retained. Each has `lang`, `wiki`, `copies` (occurrence count) and `turn` (1-based sequence
    number across all polls).
    """
    reader = spark.read.schema(PAGE_SCHEMA)
    pages_by_lang = {lang: reader.parquet(path) for lang, path in feed_dirs.items()}
    pages = (
        union_feeds(pages_by_lang)
        if pages_by_lang
        else spark.createDataFrame([], PAGE_SCHEMA)
    )
    poll_keys = ["polled_at", "poll_id"]
    responses = pages.groupBy(*poll_keys).agg(
        *(first(name).alias(name) for name in ("lang", "status", "body")),
        count("*").alias("copies"),
    )
    hour_bucket = time_bucket_index("polled_at", HOUR)
    polls = KeyedSequences.cut_by(
        pages.select(*poll_keys).distinct(), (), poll_keys, piece=hour_bucket
    )
    poll_log = responses.join(polls.with_running_total("turn", lit(1)).rows, poll_keys)
    poll_log = poll_log.withColumn("wiki", language_to_wiki("lang"))
    apply_required_settings(spark)
    poll_log.orderBy("turn").write.parquet(target_dir)
    return spark.read.schema(poll_log.schema).parquet(target_dir)
