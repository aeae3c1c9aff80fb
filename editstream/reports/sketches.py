"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from editstream.functions.fields import normalize_editor_name
from editstream.functions.times import (
    DAY,
    MINUTE,
    floor_div,
    truncate_to_hour,
    time_bucket_index,
    time_bucket_start,
    time_bucket_to_timestamp,
)
from editstream.schema.spec import TableSpec
from editstream.session import materialize
from editstream.store.store import Load

# HyperLogLog precision (log2 of the bucket count), giving standard errors of 0.8% and 0.4%.
DISTINCT_PRECISION = 14
OVERLAP_PRECISION = 16

# Wikis per block. A block's sketches (up to 64 KB each) are shuffled together for pairwise unions.
BLOCK_WIKIS = 128

EDITOR_SKETCHES = TableSpec(
    "editor_sketches",
    "wiki STRING, hour_start TIMESTAMP, edits BIGINT, editors BINARY",
    dated_by="hour_start",
    keys=("wiki", "hour_start"),
)


def distinct_sketch(*columns: str, precision: int = DISTINCT_PRECISION) -> Column:
    """Build a HyperLogLog sketch of `columns`, skipping rows where the first column is null.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    row_hash = when(col(columns[0]).isNotNull(), xxhash64(*columns))
    return hll_sketch_agg(row_hash, precision)


def add_editor_sketches(load: Load, edits: DataFrame) -> None:
    """Merge `edits` into the stored edit count and editor sketch of each wiki and hour."""
    hourly = edits.groupBy(
        "wiki", truncate_to_hour("event_time").alias("hour_start")
    ).agg(count("*").alias("edits"), distinct_sketch("user_name").alias("editors"))
    merged_sketch = coalesce(hll_union("editors", "stored.editors"), "editors")
    load.add(EDITOR_SKETCHES, hourly, ["edits"], {"editors": merged_sketch})


def unique_editors(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and all-time distinct editors per wiki from the hourly sketches."""
    day = time_bucket_start("hour_start", DAY)
    period_starts = array("hour_start", day, lit(None))
    periods = map_from_arrays(lit(["hour", "day", "all"]), period_starts)
    return (
        sketches.select("*", explode(periods).alias("period", "start"))
        .groupBy("wiki", "period", "start")
        .agg(
            F.min(coalesce("start", day)).alias("period_start"),
            F.sum("edits").alias("edits"),
            hll_sketch_estimate(hll_union_agg("editors")).alias("editors_estimate"),
        )
        .drop("start")
    )


def approx_rolling_editors(edits: DataFrame, minutes: int = 30) -> DataFrame:
    """Estimate distinct editors and articles over the trailing `minutes` at each minute with edits.

    Per-minute sketches are merged over a window partitioned by time block. Each block includes a
    copy of the preceding minutes so that its trailing windows are complete.
    """
    minute = col("minute")
    block_minutes = 4 * minutes
    current_block, last_block = (
        floor_div(minute + offset, block_minutes) for offset in (0, minutes - 1)
    )
    window = Window.partitionBy("block").orderBy(minute).rangeBetween(1 - minutes, 0)
    return (
        edits.groupBy(time_bucket_index("event_time", MINUTE).alias("minute"))
        .agg(
            count("*").alias("edits"),
            distinct_sketch("user_name").alias("editors"),
            distinct_sketch("title", "wiki").alias("articles"),
        )
        .withColumn("block", explode(sequence(current_block, last_block)))
        .select(
            (col("block") == current_block).alias("is_own"),
            time_bucket_to_timestamp(minute, MINUTE).alias("window_start"),
            F.sum("edits").over(window).alias(f"edits_{minutes}"),
            *(
                hll_sketch_estimate(hll_union_agg(name).over(window)).alias(
                    f"{name}_estimate"
                )
                for name in ("editors", "articles")
            ),
        )
        .filter("is_own")
        .drop("is_own")
    )


def approx_heavy_articles(edits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all titles with at least `min_share` of their wiki's edits, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is
    sized for an error below `min_share` / 4, and titles are filtered at 0.75 * `min_share`.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    max_titles = math.ceil(2 / min_share)
    top_titles = call_function(
        "approx_top_k", "title", lit(max_titles), lit(num_counters)
    )
    return (
        edits.groupBy("wiki")
        .agg(count("*").alias("wiki_edits"), top_titles.alias("frequent"))
        .select(
            "wiki", "wiki_edits", inline("frequent").alias("title", "edits_estimate")
        )
        .filter(col("edits_estimate") >= col("wiki_edits") * min_share * 0.75)
        .select("wiki", "title", "wiki_edits", "edits_estimate")
    )


def approx_edit_size_quantiles(edits: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate size change percentiles by language and bot flag, with rank error 1 / `accuracy`."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx("delta_bytes", list(percentiles.values()), accuracy)
    return (
        edits.filter(col("delta_bytes").isNotNull())
        .groupBy("language", "is_bot")
        .agg(
            count("*").alias("edits"),
            F.min("delta_bytes").alias("min_bytes"),
            F.max("delta_bytes").alias("max_bytes"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def approx_wiki_editor_overlap(
    edits: DataFrame, block_size: int = BLOCK_WIKIS
) -> DataFrame:
    """Estimate the union and intersection sizes of the editor sets for each pair of wikis.

    The pairwise matrix is computed from one sketch per wiki, avoiding a self-join on edits or
    editors. Each task receives two blocks of sketches and computes their tile of the matrix.
    """
    sketches = materialize(
        edits.filter(normalize_editor_name().isNotNull())
        .groupBy("wiki")
        .agg(distinct_sketch("user_name", precision=OVERLAP_PRECISION).alias("sketch"))
        .withColumn("editors", hll_sketch_estimate("sketch"))
    )
    block = floor_div(row_number().over(Window.orderBy("wiki")) - 1, block_size)
    blocks = (
        sketches.join(sketches.select("wiki", block.alias("block")), "wiki")
        .groupBy("block")
        .agg(collect_list(struct(*sketches.columns)))
    )
    tiles = (
        blocks.select(explode(sequence(lit(0), "block")), "block")
        .toDF("block_a", "block_b")
        .join(blocks.toDF("block_a", "wikis_a"), "block_a")
        .join(blocks.toDF("block_b", "wikis_b"), "block_b")
    )

    def build_cell(a: Column, b: Column) -> Column:
        union_size = hll_sketch_estimate(hll_union(a.sketch, b.sketch))
        estimates = union_size.alias("either_estimate"), (a.editors + b.editors).alias(
            "apart"
        )
        return struct(a.wiki.alias("wiki_a"), b.wiki.alias("wiki_b"), *estimates)

    def build_row(a: Column) -> Column:
        return transform(
            F.filter("wikis_b", lambda b: a.wiki < b.wiki), lambda b: build_cell(a, b)
        )

    union_size = col("either_estimate")
    intersection_size = greatest(least(col("apart") - union_size, union_size), lit(0))
    cells = tiles.select(inline(flatten(transform("wikis_a", build_row))))
    return cells.select(
        "wiki_a", "wiki_b", union_size, intersection_size.alias("shared_estimate")
    )
