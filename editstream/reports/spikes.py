"""Spike reports: baseline comparisons, editor breakdowns and detection rule evaluation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from editstream.functions.aggregates import net_bytes, sum_columns
from editstream.functions.fields import normalize_editor_name, coalesce_zero
from editstream.functions.times import (
    FIVE_MINUTES,
    MICROSECOND,
    MINUTE,
    truncate_to_hour,
    to_micros,
    truncate_to_minute,
    add_interval,
    time_bucket_index,
    time_buckets_between,
)
from editstream.operators.graphs import connected_components
from editstream.operators.intervals import with_run_start
from editstream.operators.rollups import article_counts, spike_minutes
from editstream.operators.sequences import KeyedSequences
from editstream.operators.skew import salted_join
from editstream.operators.spikes import BATCH_MIN_EDITS, MINUTE_MIN_EDITS
from editstream.schema.tables import ARTICLE
from editstream.session import materialize

_BATCH_GROUP = ["batch_id", *ARTICLE]
_ARTICLE_MINUTE = ["window_start", *ARTICLE]


def spike_baseline_ratio(
    edits: DataFrame,
    window_size: timedelta = FIVE_MINUTES,
    baseline_windows: int = 12,
    min_edits: int = BATCH_MIN_EDITS,
) -> DataFrame:
    """Compare each spike window with the article's trailing average, including empty windows."""
    article_window = Window.partitionBy(*ARTICLE).orderBy(
        time_bucket_index("window_start", window_size)
    )
    trailing_total = F.sum("edit_count").over(
        article_window.rangeBetween(-baseline_windows, -1)
    )
    return (
        article_counts(edits, window_size)
        .withColumn("baseline_avg", coalesce_zero(trailing_total) / baseline_windows)
        .filter(col("edit_count") >= min_edits)
        .withColumnRenamed("edit_count", "edits_in_window")
        .withColumn("spike_ratio", try_divide("edits_in_window", "baseline_avg"))
    )


def sliding_bursts(
    edits: DataFrame,
    window_size: timedelta = timedelta(seconds=10),
    min_edits: int = BATCH_MIN_EDITS,
) -> DataFrame:
    """Detect sliding-window bursts per article and minute, flagging those the batch rule missed.

    Rows are partitioned by minute, with the preceding `window_size` replicated as overlap. Burst
    size is the difference of two running counts, so its cost is independent of edit density.
    """
    timestamp_counts = edits.groupBy(*ARTICLE, "event_time", "batch_id").count()
    minute_buckets = explode(
        time_buckets_between(
            "event_time", add_interval("event_time", window_size), MINUTE
        )
    )
    running_window = Window.partitionBy(*ARTICLE, "minute").orderBy(
        unix_micros("event_time")
    )
    lagged_window = running_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(window_size)
    )
    bursts = (
        timestamp_counts.withColumn("minute", minute_buckets)
        .withColumn(
            "size",
            F.sum("count").over(running_window)
            - coalesce_zero(F.sum("count").over(lagged_window)),
        )
        .filter(col("minute") == time_bucket_index("event_time", MINUTE))
        .filter(col("size") >= min_edits)
        .groupBy(*_BATCH_GROUP, "minute")
        .agg(F.min("event_time").alias("first_at"), F.max("size").alias("peak_edits"))
    )
    return (
        bursts.join(edits.groupBy(*_BATCH_GROUP).count(), _BATCH_GROUP)
        .groupBy(*ARTICLE, truncate_to_minute("first_at").alias("window_start"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("peak_edits").alias("peak_edits"),
            F.max("count").alias("batch_peak"),
        )
        .withColumn("missed", col("batch_peak") < min_edits)
    )


def spike_episodes(edits: DataFrame, min_edits: int = MINUTE_MIN_EDITS) -> DataFrame:
    """Merge each article's consecutive spike minutes into episodes."""
    runs = with_run_start(
        spike_minutes(edits, min_edits), ARTICLE, "window_start", "window_start", MINUTE
    )
    episode_minutes = materialize(runs.withColumnRenamed("run_start", "started_at"))
    episode_keys = [*ARTICLE, "started_at"]
    edits_with_minute = edits.withColumn(
        "window_start", truncate_to_minute("event_time")
    )
    editor_counts = (
        salted_join(edits_with_minute, episode_minutes, _ARTICLE_MINUTE)
        .groupBy(*episode_keys)
        .agg(count_distinct("user_name").alias("editors"))
    )
    episode_stats = episode_minutes.groupBy(*episode_keys).agg(
        add_interval(F.max("window_start"), MINUTE).alias("ended_at"),
        count("*").alias("minutes"),
        F.sum("edit_count").alias("edits"),
        F.max("edit_count").alias("peak_edits"),
        min_by("window_start", struct(-col("edit_count"), "window_start")).alias(
            "peak_at"
        ),
    )
    return episode_stats.join(editor_counts, episode_keys).select(
        *episode_keys,
        "ended_at",
        "minutes",
        "edits",
        "editors",
        "peak_edits",
        "peak_at",
    )


def spike_context(
    edits: DataFrame,
    around: timedelta = timedelta(minutes=15),
    min_edits: int = BATCH_MIN_EDITS,
) -> DataFrame:
    """Return each batch alert's editor stats and the article's edit counts within `around` of it."""
    per_editor = edits.groupBy(
        *_BATCH_GROUP, normalize_editor_name().alias("editor")
    ).agg(
        F.max("ingested_at").alias("detected_at"),
        count("*").alias("edits"),
        count_if("is_bot").alias("bot_edits"),
        net_bytes(),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    editor_sort_key = when(col("editor").isNotNull(), struct(-col("edits"), "editor"))
    alerts = materialize(
        per_editor.groupBy(*_BATCH_GROUP)
        .agg(
            F.max("detected_at").alias("detected_at"),
            F.sum("edits").alias("edits_in_window"),
            *sum_columns("bot_edits", "net_bytes"),
            count("editor").alias("editors"),
            min_by("editor", editor_sort_key).alias("top_editor"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(col("edits_in_window") >= min_edits)
    )
    return alerts.drop("first", "last").join(
        _count_edits_around_alerts(alerts, edits, around), _BATCH_GROUP
    )


def _count_edits_around_alerts(
    alerts: DataFrame, edits: DataFrame, around: timedelta
) -> DataFrame:
    """Count the edits before and after each alert without a range join.

    Each alert adds four probe rows to its article's timeline, at the boundaries of its before and
    after intervals. Both counts are differences of the running edit count at those rows.
    """
    range_start = add_interval("first", -around)
    range_end = add_interval("last", around)
    alert_buckets = alerts.select(
        *ARTICLE,
        explode(time_buckets_between(range_start, range_end, around)).alias("slot"),
    ).distinct()
    timestamp_counts = materialize(
        edits.groupBy(
            *ARTICLE,
            "event_time",
            time_bucket_index("event_time", around).alias("slot"),
        )
        .count()
        .join(alert_buckets, [*ARTICLE, "slot"], "left_semi")
    )
    boundaries = array(
        add_interval(range_start, -MICROSECOND),
        add_interval("first", -MICROSECOND),
        "last",
        range_end,
    )
    probes = alerts.select(
        *_BATCH_GROUP, posexplode(boundaries).alias("probe", "event_time")
    )
    timeline = KeyedSequences.cut_by(
        timestamp_counts.unionByName(probes, allowMissingColumns=True),
        ARTICLE,
        ["event_time"],
        piece=time_bucket_index("event_time", FIVE_MINUTES),
    ).with_running_total("seen", coalesce_zero("count"))
    totals = [F.max(when(col("probe") == probe, col("seen"))) for probe in range(4)]
    return (
        timeline.rows.filter(col("probe").isNotNull())
        .groupBy(*_BATCH_GROUP)
        .agg(
            (totals[1] - totals[0]).alias("edits_before"),
            (totals[3] - totals[2]).alias("edits_after"),
        )
    )


def cross_wiki_spikes(edits: DataFrame, min_edits: int = MINUTE_MIN_EDITS) -> DataFrame:
    """Find titles that spike on multiple wikis in one clock hour, and the first wiki to spike."""
    onsets = (
        spike_minutes(edits.filter(col("title") != ""), min_edits)
        .groupBy(*ARTICLE, truncate_to_hour("window_start").alias("hour_start"))
        .agg(F.min("window_start").alias("onset"), F.sum("edit_count").alias("edits"))
    )
    return (
        onsets.groupBy("title", "hour_start")
        .agg(
            count("*").alias("wikis"),
            min_by("wiki", struct("onset", "wiki")).alias("first_wiki"),
            F.min("onset").alias("first_onset"),
            F.max("onset").alias("last_onset"),
            F.sum("edits").alias("spike_edits"),
        )
        .filter(col("wikis") > 1)
    )


def spike_threshold_sweep(
    edits: DataFrame, min_threshold: int = 2, max_threshold: int = 20
) -> DataFrame:
    """Count the alerts that the batch and minute rules would raise at each threshold."""
    scopes = create_map(
        lit("batch"),
        "batch_id",
        lit("minute"),
        time_bucket_index("ingested_at", MINUTE),
    )
    size = col("size")
    threshold_stats = (
        edits.select(explode(scopes).alias("scope", "unit"), *ARTICLE, "is_bot")
        .groupBy("scope", "unit", *ARTICLE)
        .agg(count("*").alias("size"), count_if("is_bot").alias("bots"))
        .filter(size >= min_threshold)
        .withColumn(
            "min_edits",
            explode(
                sequence(
                    lit(min_threshold), least(size, lit(max_threshold)).cast("int")
                )
            ),
        )
        .groupBy("scope", "min_edits")
        .agg(
            count("*").alias("spikes"),
            count_distinct(*ARTICLE).alias("articles"),
            F.sum(size).alias("edits_covered"),
            count_if(col("bots") * 2 > size).alias("bot_led_spikes"),
        )
    )
    thresholds = edits.sparkSession.range(
        min_threshold, max_threshold + 1, numPartitions=1
    ).select(
        explode(lit(["batch", "minute"])).alias("scope"),
        col("id").cast("int").alias("min_edits"),
    )
    return (
        threshold_stats.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("scope", "min_edits")
        .agg(*sum_columns("spikes", "articles", "edits_covered", "bot_led_spikes"))
    )


def spike_story_clusters(
    edits: DataFrame, min_edits: int = MINUTE_MIN_EDITS
) -> DataFrame:
    """Cluster spiking articles into stories when they share a human editor in the same hour.

    For each editor and hour, every article gets an edge to the one with the smallest key. This
    yields the same connected components as generating all pairwise edges.
    """
    spikes = materialize(spike_minutes(edits, min_edits))
    node = struct(*ARTICLE)
    editor_hour_keys = ["user_name", "hour"]
    editor_articles = (
        edits.filter(normalize_editor_name().isNotNull() & ~col("is_bot"))
        .select(
            truncate_to_minute("event_time").alias("window_start"),
            *ARTICLE,
            "user_name",
        )
        .distinct()
        .join(spikes, _ARTICLE_MINUTE, "left_semi")
        .select(
            "user_name",
            truncate_to_hour("window_start").alias("hour"),
            node.alias("source"),
        )
        .distinct()
    )
    edges = editor_articles.join(
        editor_articles.groupBy(*editor_hour_keys).agg(F.min("source").alias("target")),
        editor_hour_keys,
    )
    members = materialize(
        spikes.groupBy(node.alias("node"))
        .agg(count("*").alias("spike_minutes"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    stories = members.groupBy("component").agg(
        F.min("node").alias("story"), count("*").alias("story_size")
    )
    return salted_join(members, stories, ["component"], salt="node").select(
        "node.*",
        col("story.title").alias("story_title"),
        col("story.wiki").alias("story_wiki"),
        "story_size",
        "spike_minutes",
    )
