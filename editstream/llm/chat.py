"""Chat formatting for logs that contain cumulative conversation snapshots.

A chat service that logs the whole history with every request stores a conversation of n exchanges
n times, each a prefix of the next. Training on all of them over-weights early turns. Rolling hashes
of turn prefixes detect those snapshots without pairwise comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    length,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from editstream.llm.expressions import coalesce_empty
from editstream.llm.running import with_running_totals
from editstream.session import materialize

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render each turn. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.after_text))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations in `turns` (conv_id, turn, role, text), dropping prefixes of longer ones.

    Returns `conv_id`, `part`, `n_turns` (of the whole conversation), `n_copies` (number of identical
    conversations; the lowest id is kept), `text`, and `trained_spans`: the code point offsets
    (start, exclusive end) of each turn of the trained role, including its closing delimiter.

    Turn numbers 0 to `part_turns` - 1 form part 0, and so on, so long conversations span consecutive
    rows without truncation. Otherwise turn numbers only define the order. Nulls sort first, ties are
    broken by content, and duplicate rows are dropped. Null text is treated as empty and a null role
    as "unknown". Turns with a null `conv_id` and any extra columns are dropped.
    """
    role = coalesce("role", lit("unknown"))
    text = coalesce_empty("text")
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        floor(greatest("turn", lit(0)) / part_turns).alias("piece"),
        "turn",
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    prefixes = materialize(_compute_prefix_hashes(turns))
    maximal_parts = (
        prefixes.select("conv_id", "piece")
        .distinct()
        .join(_find_maximal_conversations(prefixes), "conv_id")
    )
    sorted_turns = sort_array(collect_set(struct("turn", "digest", "role", "text")))
    parts = turns.groupBy("conv_id", "piece").agg(sorted_turns.alias("turns"))
    rendered = transform(
        "turns", lambda turn: concat(template.header(turn), template.body(turn))
    )
    return parts.join(maximal_parts, ["conv_id", "piece"]).select(
        "conv_id",
        col("piece").alias("part"),
        "n_turns",
        "n_copies",
        array_join(rendered, "").alias("text"),
        _compute_loss_spans(col("turns"), template).alias("trained_spans"),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's `position` and exclusive (`before`) and inclusive (`through`) prefix hash.

    A prefix hash is the sum of the 96-bit hashes of its turns, each keyed by position. Using a sum
    lets the parts of a long conversation be processed in parallel.
    """
    order_by = ["turn", "digest"]
    partition_by = ["conv_id"]
    digests = turns.select(*partition_by, "piece", *order_by).distinct()
    numbered = with_running_totals(digests, order_by, partition_by, position=lit(1))
    high_bits = xxhash64("position", "digest").cast("decimal(20,0)")
    turn_hash = high_bits * 2**32 + F.hash("position", "digest")
    cumulative = with_running_totals(
        numbered, order_by, partition_by, through=turn_hash
    )
    prev_hash = (col("through") - turn_hash).alias("before")
    return cumulative.select(*partition_by, "piece", "position", prev_hash, "through")


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations by final hash and drop those that are a prefix of a longer one.

    Both sides of the anti-join are unique by hash, so a common prefix does not create a hot key.
    """
    final_hashes = prefixes.groupBy("conv_id").agg(
        F.max("position").alias("n_turns"), max_by("through", "position").alias("hash")
    )
    deduplicated = final_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("n_turns").alias("n_turns"),
        count("*").alias("n_copies"),
    )
    proper_prefixes = prefixes.select(col("before").alias("hash")).distinct()
    return deduplicated.join(proper_prefixes, "hash", "left_anti").drop("hash")


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + length(template.header(turn))
        end = start + length(template.body(turn))
        span = array(struct(start.alias("start"), end.alias("end")))
        spans = when(turn.role == template.trained_role, concat(acc.spans, span))
        return struct(end.alias("end"), spans.otherwise(acc.spans).alias("spans"))

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    initial = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return aggregate(turns, initial, accumulate_spans).spans
