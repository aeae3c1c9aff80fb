"""Message serialization for the edit topic, with Kafka and file-based transports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, try_validate_utf8, when
from pyspark.sql.streaming import DataStreamWriter

from editstream.files import StoragePath
from editstream.functions.times import (
    format_iso_timestamp,
    parse_time,
    time_bucket_index,
    time_bucket_start,
    time_bucket_to_timestamp,
)
from editstream.operators.columns import with_column_evaluated_once
from editstream.schema.tables import EDIT_FIELDS, TOPIC_EDITS, make_edit_id
from editstream.sources.documents import with_json_object
from editstream.sources.folders import comfortable_read_bytes, stream_folder

MESSAGE_SCHEMA = (
    "topic_partition BIGINT, topic_offset BIGINT, appended_at TIMESTAMP, value BINARY"
)

# Schema of a message's JSON value.
RECORD_FIELDS = """
    event_time STRING, title STRING, wiki STRING, language STRING, user_name STRING,
    is_bot BOOLEAN, is_new_page BOOLEAN, delta_bytes INT, comment STRING, server_url STRING,
    namespace INT
"""

# Messages appended in the same tumbling window form a batch. Spikes are detected per batch.
BATCH_INTERVAL = timedelta(seconds=10)


def to_messages(records: DataFrame, offset: str, appended_at: str) -> DataFrame:
    """Serialize records as unkeyed JSON messages with all eleven fields, including nulls."""
    value = to_json(struct(*EDIT_FIELDS), {"ignoreNullFields": "false"})
    return records.select(
        lit(0).cast("bigint").alias("topic_partition"),
        col(offset).alias("topic_offset"),
        col(appended_at).alias("appended_at"),
        value.cast("binary").alias("value"),
    )


def edits_to_messages(edits: DataFrame) -> DataFrame:
    """Serialize stored edits back into messages for replay."""
    records = edits.withColumn(
        "event_time", format_iso_timestamp("event_time", zone="Z")
    )
    return to_messages(records, offset="edit_id", appended_at="ingested_at")


def _with_parsed_record(messages: DataFrame) -> DataFrame:
    value_json = try_validate_utf8(col("value").cast("string"))
    return with_json_object(messages, "record", value_json, RECORD_FIELDS)


def parse_records(messages: DataFrame) -> DataFrame:
    """Parse each message into its eleven fields, leaving the values as sent."""
    return _with_parsed_record(messages).select("record.*")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into typed edit fields, with a `reason` if the edit table rejects them.

    The raw `value` is retained for rejected messages only.
    """
    record = col("record")
    parsed_df = with_column_evaluated_once(
        _with_parsed_record(messages), "event_time", parse_time(record["event_time"])
    )
    typed_df = parsed_df.withColumns(
        {name: record[name] for name in EDIT_FIELDS if name != "event_time"}
    )
    reason = when(record.isNull(), "bad_json").otherwise(
        TOPIC_EDITS.first_null(EDIT_FIELDS)
    )
    return (
        typed_df.withColumn("reason", reason)
        .withColumn("value", when(col("reason").isNotNull(), col("value")))
        .drop("record", "record_has_misfit")
    )


def is_accepted() -> Column:
    return col("reason").isNull()


def get_accepted_edits(decoded_df: DataFrame) -> DataFrame:
    """Map accepted messages to the edit table schema.

    Batch IDs and ingestion times depend only on the broker timestamp, so replays are deterministic.
    """
    batch_id = time_bucket_index("appended_at", BATCH_INTERVAL)
    return decoded_df.filter(is_accepted()).select(
        make_edit_id("topic_offset", "topic_partition").alias("edit_id"),
        batch_id.alias("batch_id"),
        time_bucket_to_timestamp(batch_id + 1, BATCH_INTERVAL).alias("ingested_at"),
        *EDIT_FIELDS,
        "topic_partition",
        "topic_offset",
        "appended_at",
        time_bucket_start("appended_at", BATCH_INTERVAL).alias("batch_start"),
    )


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Map rejected messages to the quarantine table schema."""
    return decoded_df.filter(~is_accepted()).select(
        "topic_partition", "topic_offset", "appended_at", "reason", "value"
    )


def decode_edits(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages and return the valid edits."""
    return get_accepted_edits(decode_messages(messages))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by compressed Parquet files, for running without a broker."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_folder(
            spark, self.path, MESSAGE_SCHEMA, comfortable_read_bytes(spark)
        )

    def publish(self, messages: DataFrame) -> None:
        if StoragePath(messages.sparkSession, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"a stream publishes to {self.path}; readers would see only its files"
            )
        messages.write.parquet(self.path, mode="append", compression="zstd")

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once delivery, including across restarts."""
        return messages.writeStream.format("parquet").options(
            path=self.path, compression="zstd"
        )


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    starting_offsets: str = "latest"

    @property
    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
        }

    @property
    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.compression.type": "gzip",
            "kafka.linger.ms": "50",
            "kafka.batch.size": "16384",
        }

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        """Rename and cast the Kafka connector's columns to match `MESSAGE_SCHEMA`."""
        return kafka_df.select(
            col("partition").cast("bigint").alias("topic_partition"),
            col("offset").alias("topic_offset"),
            col("timestamp").alias("appended_at"),
            "value",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.consumer_options | {"startingOffsets": "earliest"}
        return self.as_messages(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.consumer_options)
        # Without minPartitions, a hot Kafka partition would be read by a single task.
        return self.as_messages(
            reader.load(minPartitions=spark.sparkContext.defaultParallelism)
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select("value").write.format("kafka").options(
            **self.producer_options
        ).save()

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return an at-least-once stream writer; an interrupted batch is resent in full."""
        return (
            messages.select("value")
            .writeStream.format("kafka")
            .options(**self.producer_options)
        )


Topic = FolderTopic | BrokerTopic


def topic_from_address(address: str, starting_offsets: str = "latest") -> Topic:
    """Return a Kafka topic for `kafka://host:port[,host:port]/name`, otherwise a folder topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return BrokerTopic(servers, name, starting_offsets)
