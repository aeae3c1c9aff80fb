"""Read server-sent event (SSE) frames from capture files and parse them into edit records."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_, or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    concat,
    from_json,
    is_variant_null,
    lit,
    make_valid_utf8,
    nullif,
    schema_of_variant,
    shiftright,
    size,
    split,
    substr,
    substring,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    variant_get,
    when,
    xxhash64,
)

from editstream.functions import fields
from editstream.functions.times import format_iso_timestamp
from editstream.operators.columns import with_column_evaluated_once
from editstream.sources.documents import with_json_object

FRAME_SCHEMA = "frame_id BIGINT, received_at TIMESTAMP, frame STRING"

# Publish only edits and page creations in the article namespace, with comments truncated.
CHANGE_TYPES = ("edit", "new")
NAMESPACES = (0,)
MAX_COMMENT_LENGTH = 200

PUBLISHED = "published"

# Schema of the payload fields in use. `timestamp` is either epoch seconds or a string.
PAYLOAD_FIELDS = """
    type STRING, namespace INT, title STRING, wiki STRING, user STRING, bot BOOLEAN,
    comment STRING, server_url STRING, timestamp STRING, meta STRUCT<dt STRING>,
    length STRUCT<old INT, new INT>
"""
_TEXT_FIELDS = ("title", "wiki", "user", "comment", "server_url")
_NON_NULLABLE_FIELDS = ("meta", "wiki", "length")

# Epoch seconds for years 1 to 9999, the range that an ISO 8601 string can represent.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def write_capture(frames: DataFrame, folder: str) -> None:
    """Append frames to a folder of capture text files, delimited by blank lines."""
    frames.select("frame").write.mode("append").text(folder, lineSep="\n\n")


def read_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Read frames from capture files. Spark splits large files on the blank-line delimiter."""
    return spark.read.text(folder, lineSep="\n\n").toDF("frame")


def stream_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Stream frames from capture files, using the file modification time as `received_at`.

    Text files have no row IDs, so frames are numbered within each file split, starting from the
    split's byte offset plus a 51-bit hash of the file path. `frame_id` is unique within a file;
    IDs from two files can collide only if their path hashes are close enough to overlap.
    """

    def assign_frame_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split_counts = Counter()
        for batch in batches:
            split_ids = batch["frame_id"]
            row_offsets = split_ids.groupby(split_ids).cumcount() + split_ids.map(
                split_counts
            )
            split_counts.update(split_ids.value_counts().to_dict())
            yield batch.assign(frame_id=split_ids + row_offsets)

    file_base_id = shiftright(xxhash64("_metadata.file_path"), 13)
    frames = spark.readStream.text(folder, lineSep="\n\n").select(
        (file_base_id + F.col("_metadata.file_block_start")).alias("frame_id"),
        unix_micros("_metadata.file_modification_time").alias("received_at"),
        make_valid_utf8("value").alias("frame"),
    )
    numbered_df = frames.mapInPandas(assign_frame_ids, frames.schema)
    return numbered_df.withColumn("received_at", timestamp_micros("received_at"))


def _extract_data_lines() -> Column:
    """Extract a frame's data lines, stripping the prefix and at most one following space."""
    lines = F.filter(split("frame", "\n"), lambda line: line.startswith("data:"))
    return transform(
        lines,
        lambda line: substr(line, when(line.startswith("data: "), 7).otherwise(6)),
    )


def extract_payloads(frames: DataFrame) -> DataFrame:
    """Return each non-empty frame payload and its number of data lines."""
    return (
        with_column_evaluated_once(frames, "lines", _extract_data_lines())
        .select(
            array_join("lines", "\n").alias("payload"),
            size("lines").alias("data_lines"),
        )
        .where(F.col("payload") != "")
    )


def _parse_variant_fields() -> Column:
    """Reparse fields as variants for the few payloads whose typed values are ambiguous.

    Typed parsing cannot distinguish a missing field from a JSON null, and coerces any value to a
    string. A payload is reparsed if a field is null or a string could have been another JSON type.
    """
    change = F.col("change")
    text_cols = [change[name] for name in _TEXT_FIELDS]
    first_chars = concat(*(substring(col, 1, 1) for col in text_cols))
    is_unambiguous = (
        ~first_chars.rlike(r"[-\d\[{]")
        & ~arrays_overlap(array(*text_cols), lit(["true", "false"]))
        & change["meta"]["dt"].rlike(r"^\d{4}-")
        & change["timestamp"].rlike(r"^\d+\z")
        & reduce(
            and_, (change[name].isNotNull() for name in ("namespace", "bot", "length"))
        )
    )
    field_names = (*_TEXT_FIELDS, "namespace", "bot", "timestamp", "meta", "length")
    variants = from_json(
        "payload", ", ".join(f"{name} VARIANT" for name in field_names)
    )
    return when(is_unambiguous, None).otherwise(variants)


def _is_variant_type(value: Column, *type_names: str) -> Column:
    """Check whether a variant has one of the given types (VOID is JSON null); null if missing."""
    return schema_of_variant(value).isin(*type_names)


def _has_invalid_field() -> Column:
    raw = F.col("sent")
    text_cols = [
        *(raw[name] for name in _TEXT_FIELDS),
        variant_get(raw["meta"], "$.dt", "variant"),
    ]
    violations = [
        F.col("change_has_misfit"),
        *(is_variant_null(raw[name]) for name in _NON_NULLABLE_FIELDS),
        *(~_is_variant_type(col, "STRING", "VOID") for col in text_cols),
        ~_is_variant_type(raw["timestamp"], "BIGINT", "STRING", "VOID"),
    ]
    return reduce(or_, violations)


def _parse_and_classify(
    frames: DataFrame, types: Sequence[str], namespaces: Sequence[int]
) -> DataFrame:
    """Add the typed `change`, its raw variants (`sent`) where needed, and the `outcome`."""
    change, raw = F.col("change"), F.col("sent")
    is_allowed_type = change["type"].isin(*types)
    frames = with_column_evaluated_once(
        frames, "payload", array_join(_extract_data_lines(), "\n")
    )
    frames = with_json_object(frames, "change", F.col("payload"), PAYLOAD_FIELDS)
    frames = with_column_evaluated_once(
        frames, "sent", when(is_allowed_type, _parse_variant_fields())
    )
    # A namespace sent as 0.0 matches numerically, but has the wrong type.
    raw_namespace = when(
        ~_is_variant_type(raw["namespace"], "STRING", "BOOLEAN"), raw["namespace"]
    )
    namespace = coalesce(change["namespace"], raw_namespace.try_cast("double"))
    outcome = (
        when(F.col("payload") == "", "no_data")
        .when(change.isNull(), "bad_json")
        .when(~is_allowed_type.eqNullSafe(True), "other_type")
        .when(~namespace.isin(*namespaces).eqNullSafe(True), "other_namespace")
        .when(_has_invalid_field(), "bad_field")
        .otherwise(PUBLISHED)
    )
    return with_column_evaluated_once(frames, "outcome", outcome)


def classify_frames(
    frames: DataFrame,
    types: Sequence[str] = CHANGE_TYPES,
    namespaces: Sequence[int] = NAMESPACES,
) -> DataFrame:
    """Add an `outcome` column: published, or the first matching rejection reason."""
    return _parse_and_classify(frames, types, namespaces).select(
        *frames.columns, "outcome"
    )


def _field_or_default(name: str, default: object) -> Column:
    """Return a field's value, or `default` if it is missing. An explicit JSON null stays null."""
    return coalesce(F.col("change")[name], when(F.col("sent")[name].isNull(), default))


def _parse_epoch_time() -> Column:
    """Parse `timestamp` as epoch seconds, quoted or not; null if invalid or out of range."""
    seconds = F.col("change.timestamp").try_cast("bigint")
    return timestamp_seconds(when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def _event_time() -> Column:
    """Return `meta.dt`, falling back to `timestamp` with epoch seconds formatted as ISO 8601."""
    return coalesce(
        nullif("change.meta.dt", lit("")),
        format_iso_timestamp("epoch_time", zone="Z"),
        _field_or_default("timestamp", ""),
    )


def normalize_changes(
    frames: DataFrame,
    types: Sequence[str] = CHANGE_TYPES,
    namespaces: Sequence[int] = NAMESPACES,
    comment_length: int = MAX_COMMENT_LENGTH,
) -> DataFrame:
    """Flatten publishable frames into edit records, keeping all input columns except `frame`."""
    change = F.col("change")
    wiki = _field_or_default("wiki", "")
    return (
        _parse_and_classify(frames, types, namespaces)
        .where(F.col("outcome") == PUBLISHED)
        .withColumn("epoch_time", _parse_epoch_time())
        .select(
            *(column for column in frames.columns if column != "frame"),
            _event_time().alias("event_time"),
            _field_or_default("title", "").alias("title"),
            wiki.alias("wiki"),
            fields.wiki_to_language(wiki).alias("language"),
            _field_or_default("user", "").alias("user_name"),
            _field_or_default("bot", False).alias("is_bot"),
            fields.is_new_page(change["type"]).alias("is_new_page"),
            fields.byte_delta("change.length.new", "change.length.old").alias(
                "delta_bytes"
            ),
            fields.truncate_comment(change["comment"], comment_length).alias("comment"),
            _field_or_default("server_url", "").alias("server_url"),
            change["namespace"].alias("namespace"),
        )
    )
