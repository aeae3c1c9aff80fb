"""Edit traffic trends by minute, language, wiki and article."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from editstream.functions.aggregates import (
    COUNTERS,
    edit_counters,
    net_bytes,
    sum_columns,
)
from editstream.functions.fields import coalesce_zero
from editstream.functions.times import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    to_utc_date,
    truncate_to_hour,
    truncate_to_minute,
    time_bucket_index,
    time_bucket_start,
    time_bucket_to_timestamp,
)
from editstream.operators.ranking import top_per_group
from editstream.operators.spikes import BATCH_MIN_EDITS, flag_spikes
from editstream.schema.tables import ARTICLE


def dominant_language_per_minute(edits: DataFrame) -> DataFrame:
    """Return the language with the most edits in each minute, and its share of the total."""
    counts = edits.groupBy(
        truncate_to_minute("event_time").alias("window_start"), "language"
    ).count()
    return (
        counts.groupBy("window_start")
        .agg(
            min_by("language", struct(-col("count"), "language")).alias("top_language"),
            F.max("count").alias("language_edits"),
            F.sum("count").alias("total_edits"),
            F.count("*").alias("languages"),
        )
        .withColumn("share", col("language_edits") / col("total_edits"))
    )


def language_share_trend(edits: DataFrame) -> DataFrame:
    """Compute each language's hourly edit count, share and day-over-day growth."""
    counts = edits.groupBy(
        truncate_to_hour("event_time").alias("hour_start"), "language"
    ).agg(F.count("*").alias("edit_count"), count_if("is_bot").alias("bot_edits"))
    language_window = Window.partitionBy("language").orderBy(
        time_bucket_index("hour_start", HOUR)
    )
    previous_day_window = language_window.rangeBetween(-DAY // HOUR, -DAY // HOUR)
    count = col("edit_count")
    return counts.select(
        "hour_start",
        "language",
        count,
        (count / F.sum(count).over(Window.partitionBy("hour_start"))).alias("share"),
        (col("bot_edits") / count).alias("bot_share"),
        coalesce_zero(F.sum(count).over(previous_day_window)).alias("day_before_count"),
    ).withColumn("growth", try_divide(count, "day_before_count"))


def rolling_edit_velocity(edits: DataFrame, minutes: int = 30) -> DataFrame:
    """Compute rolling totals over the trailing `minutes`, including minutes with no edits."""
    per_minute = edits.groupBy(
        time_bucket_index("event_time", MINUTE).alias("minute")
    ).agg(*edit_counters())
    last_minute = edits.agg(time_bucket_index(F.max("event_time"), MINUTE)).scalar()
    current_minute_edits = when(col("age") == 0, col("total_edits")).otherwise(0)
    total_col = f"total_{minutes}"
    bot_col = f"bot_{minutes}"
    return (
        per_minute.withColumn("age", explode(sequence(lit(0), lit(minutes - 1))))
        .groupBy((col("minute") + col("age")).alias("span"))
        .agg(
            F.sum(current_minute_edits).alias("minute_edits"),
            F.sum("total_edits").alias(total_col),
            F.sum("bot_edits").alias(bot_col),
            F.sum("human_edits").alias(f"human_{minutes}"),
            F.sum("new_pages").alias(f"new_pages_{minutes}"),
        )
        .filter(col("span") <= last_minute)
        .select(
            time_bucket_to_timestamp(col("span"), MINUTE).alias("window_start"),
            "*",
            (col(total_col) / minutes).alias("edits_per_minute"),
            (col(bot_col) / col(total_col)).alias("bot_share"),
        )
        .drop("span")
    )


def top_articles_per_window(
    edits: DataFrame,
    window_size: timedelta = FIVE_MINUTES,
    limit: int = 20,
    min_edits: int = BATCH_MIN_EDITS,
) -> DataFrame:
    """Return the most-edited articles in each tumbling event-time window."""
    counts = edits.groupBy(
        time_bucket_start("event_time", window_size).alias("window_start"), *ARTICLE
    ).agg(
        F.count("*").alias("edit_count"), count_distinct("user_name").alias("editors")
    )
    ranked = top_per_group(
        counts, ["window_start"], limit, desc("edit_count"), *ARTICLE
    )
    return flag_spikes(
        ranked.select("window_start", "place", *ARTICLE, "edit_count", "editors"),
        min_edits,
    )


def top_articles_history(
    edits: DataFrame,
    step: timedelta = FIVE_MINUTES,
    lookback_steps: int = 3,
    limit: int = 20,
) -> DataFrame:
    """Rank articles at each step over the trailing `lookback_steps`, with their previous rank."""
    bucket = time_bucket_index("event_time", step)
    tick = col("tick")
    totals = (
        edits.select(
            explode(sequence(bucket + 1, bucket + lookback_steps)).alias("tick"),
            *ARTICLE,
        )
        .groupBy("tick", *ARTICLE)
        .agg(F.count("*").alias("total_edits"))
    )
    article_window = Window.partitionBy(*ARTICLE).orderBy(tick)
    return top_per_group(totals, ["tick"], limit, desc("total_edits"), *ARTICLE).select(
        time_bucket_to_timestamp(tick, step).alias("as_of"),
        "place",
        *ARTICLE,
        "total_edits",
        F.max("place")
        .over(article_window.rangeBetween(-1, -1))
        .alias("previous_place"),
    )


def activity_summary(edits: DataFrame) -> DataFrame:
    """Compute totals per date and wiki, per date, per wiki and overall, with exact distinct counts.

    A single cube with two distinct counts would expand every edit into twelve rows, so each metric
    is pre-aggregated separately. Articles belong to one wiki, so their counts are additive across
    wikis.
    """
    edits_with_date = edits.withColumn("event_date", to_utc_date("event_time"))
    dimensions = ("event_date", "wiki")
    counters = edits_with_date.groupBy(*dimensions).agg(*edit_counters(), net_bytes())
    editors = edits_with_date.select(*dimensions, "user_name").distinct()
    articles = edits_with_date.groupingSets([dimensions, ["wiki"]], *dimensions).agg(
        count_distinct("title").alias("articles")
    )
    aggregates = [
        counters.cube(*dimensions).agg(*sum_columns(*COUNTERS, "net_bytes")),
        editors.cube(*dimensions).agg(
            count_distinct("user_name").alias("unique_editors")
        ),
        articles.groupingSets([dimensions, ["event_date"]], *dimensions).agg(
            *sum_columns("articles")
        ),
    ]
    by_date, by_wiki = (col(column).isNotNull() for column in dimensions)
    level = (
        when(by_date & by_wiki, "date_wiki").when(by_date, "date").when(by_wiki, "wiki")
    )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aggregates)
        .groupBy(level.otherwise("all").alias("level"), *dimensions)
        .agg(*sum_columns(*COUNTERS, "unique_editors", "articles", "net_bytes"))
    )


def adaptive_wiki_baseline(
    edits: DataFrame,
    window_size: timedelta = FIVE_MINUTES,
    alpha: float = 0.1,
    surge_cap: float = 3,
) -> DataFrame:
    """Compare each wiki's window counts with a capped exponentially weighted moving average.

    Each count is weighted by `alpha` and capped at `surge_cap * baseline + 1` to limit the effect
    of surges. The cap makes each step depend on the previous one, so the pre-aggregated window
    counts are processed sequentially, one Arrow batch at a time.
    """

    def compute_baselines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_wiki, next_bucket, baseline = None, 0, 0.0
        for batch in batches:
            baselines = []
            for wiki, bucket, count in zip(*batch.to_pydict().values()):
                if wiki == current_wiki:
                    baseline *= (1 - alpha) ** (bucket - next_bucket)
                else:
                    baseline = float(count)
                baselines.append(baseline)
                baseline = (1 - alpha) * baseline + alpha * min(
                    count, surge_cap * baseline + 1
                )
                current_wiki, next_bucket = wiki, bucket + 1
            yield batch.append_column("baseline", pa.array(baselines, pa.float64()))

    return (
        edits.groupBy(
            "wiki", time_bucket_index("event_time", window_size).alias("slot")
        )
        .agg(F.count("*").alias("edits"))
        .repartition("wiki")
        .sortWithinPartitions("wiki", "slot")
        .mapInArrow(
            compute_baselines, "wiki STRING, slot BIGINT, edits BIGINT, baseline DOUBLE"
        )
        .select(
            "wiki",
            time_bucket_to_timestamp(col("slot"), window_size).alias("window_start"),
            "edits",
            "baseline",
            (col("edits") / greatest("baseline", lit(1.0))).alias("ratio"),
        )
    )
