"""Editor activity reports: top editors, sessions and interactions between editors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    posexplode,
    struct,
    when,
)

from editstream.functions.aggregates import net_bytes
from editstream.functions.fields import edit_size, normalize_editor_name, coalesce_zero
from editstream.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    time_bucket_index,
)
from editstream.operators.creations import (
    is_non_creator_edit,
    get_page_creations,
    join_edits_after_creation,
)
from editstream.operators.graphs import page_rank
from editstream.operators.intervals import with_run_start
from editstream.operators.merges import first_per_key
from editstream.operators.ranking import top_per_group
from editstream.operators.sequences import KeyedSequences
from editstream.operators.skew import salted_join_with_counts
from editstream.schema.tables import ARTICLE
from editstream.session import materialize

HALF_HOUR = timedelta(minutes=30)
EDIT_ORDER = ("event_time", "edit_id")


def top_editors_per_wiki(edits: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top editors per wiki and bot flag, with their share of that group's edits."""
    group_keys = ["wiki", "is_bot"]
    per_editor = (
        edits.filter(normalize_editor_name().isNotNull())
        .groupBy(*group_keys, "user_name")
        .agg(
            count("*").alias("edits"),
            count_distinct("title").alias("articles"),
            count_if("is_new_page").alias("new_pages"),
        )
    )
    return (
        top_per_group(per_editor, group_keys, limit, desc("edits"), "user_name")
        .join(edits.groupBy(*group_keys).count(), group_keys)
        .withColumn("share", col("edits") / col("count"))
        .select(
            *group_keys, "place", "user_name", "edits", "articles", "new_pages", "share"
        )
    )


def editor_sessions(edits: DataFrame, gap: timedelta = HALF_HOUR) -> DataFrame:
    """Sessionize each editor's edits; inactivity longer than `gap` starts a new session.

    Edits in the same `gap`-sized time bucket always share a session, so sessions are computed over
    each editor's buckets. This avoids sorting a high-volume bot's edits in a single partition.
    """
    named_edits = edits.filter(normalize_editor_name().isNotNull())
    bucketed_edits = named_edits.withColumn(
        "slot", time_bucket_index("event_time", gap)
    )
    buckets = bucketed_edits.groupBy("user_name", "slot").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("count"),
    )
    sessions = with_run_start(buckets, ["user_name"], "first", "last", gap).select(
        "user_name", "slot", "count", col("run_start").alias("session_start")
    )
    per_wiki = (
        salted_join_with_counts(
            bucketed_edits, materialize(sessions), ["user_name", "slot"]
        )
        .groupBy("user_name", "session_start", "wiki")
        .agg(
            F.max("event_time").alias("session_end"),
            count("*").alias("edits"),
            count_if("is_bot").alias("bot_edits"),
            count_distinct("title").alias("articles"),
            net_bytes(),
        )
    )
    return per_wiki.groupBy("user_name", "session_start").agg(
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in ("edits", "bot_edits", "articles")),
        count("*").alias("wikis"),
        F.sum("net_bytes").alias("net_bytes"),
    )


def new_page_followup(edits: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Summarize each new page's follow-up edits in the `within` period after its first creation."""
    creations = get_page_creations(
        first_per_key(edits.filter("is_new_page"), ARTICLE, EDIT_ORDER)
    )
    other_editor = when(is_non_creator_edit(), col("user_name"))
    followup_stats = (
        join_edits_after_creation(creations, edits, within)
        .groupBy(*ARTICLE)
        .agg(
            count("*").alias("followups"),
            F.sum("delta_bytes").alias("followup_bytes"),
            count_distinct(other_editor).alias("other_editors"),
            F.min(when(is_non_creator_edit(), col("event_time"))).alias(
                "first_response_at"
            ),
        )
    )
    return creations.join(followup_stats, list(ARTICLE), "left").withColumns(
        {
            name: coalesce_zero(name)
            for name in ("followups", "followup_bytes", "other_editors")
        }
    )


def edit_wars(
    edits: DataFrame, min_reverts: int = 3, within: timedelta = HALF_HOUR
) -> DataFrame:
    """Find runs of consecutive article edits in which editors revert each other's size changes."""
    previous = col("previous")
    is_revert = (
        (col("editor") != previous["editor"])
        & (micros_between(previous["event_time"], "event_time") <= to_micros(within))
        & (col("delta_bytes") != 0)
        & (col("delta_bytes").cast("bigint") + previous["delta_bytes"] == 0)
    )
    history = edits.select(
        *ARTICLE, *EDIT_ORDER, normalize_editor_name().alias("editor"), "delta_bytes"
    )
    reverts = (
        KeyedSequences.balanced(history, ARTICLE, EDIT_ORDER)
        .with_previous("editor", "delta_bytes")
        .with_running_total("run", when(is_revert, 0).otherwise(1))
        .rows.filter(is_revert)
    )
    participants = posexplode(array("editor", previous["editor"])).alias(
        "side", "party"
    )
    return (
        reverts.select("*", participants)
        .groupBy(*ARTICLE, "run")
        .agg(
            F.min(previous).alias("opening"),
            F.max("event_time").alias("ended_at"),
            count_if(col("side") == 0).alias("undos"),
            count_distinct("party").alias("editors"),
            F.max(edit_size()).alias("bytes"),
        )
        .filter(col("undos") >= min_reverts)
        .select(
            col("opening.edit_id").alias("first_edit_id"),
            *ARTICLE,
            col("opening.event_time").alias("started_at"),
            "ended_at",
            "undos",
            "editors",
            "bytes",
        )
    )


def article_transitions(edits: DataFrame, within: timedelta = HALF_HOUR) -> DataFrame:
    """Count article-to-article transitions between consecutive edits by the same human editor."""
    human_edits = edits.filter(
        normalize_editor_name().isNotNull() & ~col("is_bot")
    ).select("user_name", *EDIT_ORDER, struct(*ARTICLE).alias("target"))
    source = col("previous.target")
    is_within_limit = micros_between("previous.event_time", "event_time") <= to_micros(
        within
    )
    return (
        KeyedSequences.balanced(human_edits, ["user_name"], EDIT_ORDER)
        .with_previous("target")
        .rows.filter(is_within_limit & (source != col("target")))
        .groupBy(source.alias("source"), "target")
        .agg(count("*").alias("weight"))
    )


def article_attention_rank(
    edits: DataFrame, within: timedelta = HALF_HOUR
) -> DataFrame:
    """Run PageRank on the article transition graph; bots are excluded to avoid inflating scores."""
    return page_rank(article_transitions(edits, within)).select(
        "node.*",
        col("weight_in").alias("moves_in"),
        col("weight_out").alias("moves_out"),
        "score",
    )
