"""Helpers to start streaming queries and commit their micro-batches to a store as loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from editstream.session import is_local_mode
from editstream.store.compaction import StreamCompactor
from editstream.store.store import Load, Store

# Trigger modes: run a micro-batch at a fixed interval, process all available data and then stop,
# or process each replay batch as soon as it is available.
TRIGGER = "10 seconds"
AVAILABLE_NOW = "available-now"
BACK_TO_BACK = "0 seconds"

_PARTITIONS = "spark.sql.shuffle.partitions"


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str, trigger: str
) -> StreamingQuery:
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    # State partitions are never coalesced; in local mode, having more than cores only adds overhead.
    original_partitions = spark.conf.get(_PARTITIONS)
    if is_local_mode(spark):
        spark.conf.set(
            _PARTITIONS,
            min(int(original_partitions), spark.sparkContext.defaultParallelism),
        )
    try:
        return (
            writer.trigger(**trigger_kwargs)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )
    finally:
        spark.conf.set(_PARTITIONS, original_partitions)


def start_loads(
    stream: DataFrame,
    store: Store,
    job_name: str,
    write_fn: Callable[[Load, DataFrame], None],
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit each micro-batch to `store` exactly once, as a load named `<job_name>-<batch_id>`.

    Jobs on a fixed trigger interval also compact the store in the background, without blocking.
    """
    compactor = StreamCompactor(store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def write_batch(load: Load) -> None:
            write_fn(replace(load, few_dates=True), batch)

        if not store.apply(
            f"{job_name}-{batch_id}", write_batch, follows=f"{job_name}-{batch_id - 1}"
        ):
            # This batch is already committed, but stateful operators must still process its rows.
            batch.write.save(format="noop", mode="append")
        if trigger not in (AVAILABLE_NOW, BACK_TO_BACK):
            compactor.start()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(stream.sparkSession, writer, store.checkpoint_path(job_name), trigger)
