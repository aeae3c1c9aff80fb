"""Mixing sources to target weights by weighted fair queueing, in native operations.

Each source is a queue of its shuffled documents, gone through up to `max_epochs` times. A copy's
virtual finish time is the words that its queue has served with it, divided by the source's target.
Sorting all copies by that time interleaves the sources, so that every prefix of the result has the
target proportions, and the mix is the longest prefix within the budget.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from editstream.llm.corpus import document_key, lookup_documents_by_key
from editstream.llm.expressions import split_words
from editstream.llm.running import range_partition, with_running_totals
from editstream.operators.skew import salted_join
from editstream.session import materialize


@dataclass(frozen=True)
class MixPlan:
    """The plan of a mix. It names documents by `key` (see `document_key`) and holds no text.

    `documents`: key, source, size, source_size, and the source's target, all in words.
    `schedule`: key, epoch, finish_time, and `start`, the words before it, of each copy taken.
    """

    documents: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Every document's `doc_id` and figures, with the `copies` and words `taken` of it."""
        taken = self.documents.join(self.schedule.groupBy("key").count(), "key", "left")
        copies = coalesce("count", lit(0))
        return taken.select(
            *("key.doc_id", "size", "source_size", "target"),
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def take_from(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: each row of `docs`, with all its columns, as often as it is taken.

        A partition holds a random share of the documents in the order of the schedule. Every file
        written from it thus interleaves the sources, and a document's copies lie an epoch apart.
        """
        return lookup_documents_by_key(docs, self.schedule, order="start")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (doc_id, text, source) by `weights` (source, weight).

    The sources share `budget` words, by default as many as the corpus has. A target stops at
    `max_epochs` times its source's size, and the excess goes to the others by weight. The plan
    depends on the rows and `seed` only, not on their order or partitioning.

    Null is a source like any other. Nothing is taken from a source without a positive weight, or of
    a text without words (null included). Rows that agree in `doc_id` and `text` are one document,
    of the first of their sources. Other columns are ignored.
    """
    size = F.size(split_words("text")).cast("long")
    sized = docs.select(
        document_key().alias("key"), _source_join_key(), size.alias("size")
    ).groupBy("key")
    sized = materialize(
        sized.agg(F.min("queue").alias("queue"), F.min("size").alias("size"))
    )
    if budget is None:
        budget = sized.agg(F.sum("size")).first()[0] or 0
    targets = _compute_source_targets(sized, weights, budget, max_epochs)
    documents = materialize(salted_join(sized, targets, ["queue"], salt="key"))
    schedule = _build_schedule(documents, budget, max_epochs, seed)
    figures = documents.select("key", "queue.source", "size", "source_size", "target")
    return MixPlan(figures, schedule)


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources of `docs`, in code point order with null last, the weights of `cycle`."""
    sources = range_partition(docs.select(_source_join_key()).distinct(), "queue")
    ranked = with_running_totals(sources, ["queue"], rank=lit(1))
    weight = lit(list(cycle))[((col("rank") - 1) % len(cycle)).cast("int")]
    return ranked.select("queue.source", weight.alias("weight"))


def _source_join_key() -> Column:
    """The source as a join key that is never null, and sorts null last."""
    return struct(col("source").isNull().alias("unnamed"), "source").alias("queue")


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Each source's `target`: its weight times a common level, or its capacity if that is less.

    Sources fill up in the order of capacity / weight. Supposing that exactly those before one
    source are full gives a level that is never too high, and right once: the level is the maximum.
    """
    weights = weights.select(_source_join_key(), col("weight").cast("double")).filter(
        "weight > 0"
    )
    weights = weights.groupBy("queue").agg(F.max("weight").alias("weight"))
    sizes = sized.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weight = coalesce("weight", lit(0.0))
    capacity = max_epochs * col("source_size")
    sources = sizes.join(weights, "queue", "left").withColumn(
        "full_at", capacity / col("weight")
    )
    sources = range_partition(sources, "full_at", "queue")

    weighted = sources.filter("weight > 0")
    filling = with_running_totals(
        weighted, ["full_at", "queue"], held=capacity, weighed=weight
    )
    open_weight = weighted.agg(F.sum("weight")).scalar() - col("weighed") + weight
    level = try_divide(budget - (col("held") - capacity), open_weight)
    level = filling.agg(F.max(level)).first()[0] or 0.0
    return sources.select(
        "queue", "source_size", least(capacity, weight * level).alias("target")
    )


def _build_schedule(
    documents: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    size = col("size")
    queued = documents.filter((size > 0) & (col("target") > 0))
    queued = queued.withColumn("draw", xxhash64(lit(seed), "key"))
    queued = range_partition(queued, "queue", "draw", "key")
    queued = with_running_totals(queued, ["draw", "key"], by=["queue"], served=size)

    copies = queued.withColumn("epoch", explode(lit(list(range(max_epochs)))))
    finish_time = (col("epoch") * col("source_size") + col("served")) / col("target")
    copies = copies.select("key", "epoch", "size", finish_time.alias("finish_time"))
    order = "finish_time", "key", "epoch"
    sent = with_running_totals(range_partition(copies, *order), order, sent=size)
    start = (col("sent") - size).alias("start")
    return sent.filter(col("sent") <= budget).select(
        "key", "epoch", "finish_time", start
    )
