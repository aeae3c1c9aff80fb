"""Queries on editor activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editstream.reports import editors
from editstream.sources.datasets import read_edits


def top_editors_per_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's top ten bots and top ten humans by edit count."""
    return editors.top_editors_per_wiki(read_edits(spark, data_dir))


TOP_EDITORS_PER_WIKI_SQL = """
WITH counts AS (
    SELECT wiki, is_bot, user_name, count(*) AS size, count(DISTINCT title) AS articles,
           count(*) FILTER (is_new_page) AS new_pages,
           count(*) / sum(count(*)) OVER (PARTITION BY wiki, is_bot) AS share
    FROM edits GROUP BY wiki, is_bot, user_name
)
SELECT wiki, is_bot,
       row_number() OVER (PARTITION BY wiki, is_bot ORDER BY size DESC, user_name)::INT AS place,
       user_name, size AS edits, articles, new_pages, share
FROM counts WHERE user_name <> '' QUALIFY place <= 10
"""


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each editor's edits, for comparing bot and human sessions."""
    return editors.editor_sessions(read_edits(spark, data_dir))


EDITOR_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
        PARTITION BY user_name ORDER BY event_time) AS gap
    FROM edits WHERE user_name <> ''
), sittings AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (
        PARTITION BY user_name ORDER BY event_time) AS sitting
    FROM gaps
)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS edits, count(*) FILTER (is_bot) AS bot_edits,
       count(DISTINCT (title, wiki)) AS articles, count(DISTINCT wiki) AS wikis,
       coalesce(sum(delta_bytes), 0)::BIGINT AS net_bytes
FROM sittings GROUP BY user_name, sitting
"""


def new_page_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new page with stats on the follow-up edits in its first hour."""
    return editors.new_page_followup(read_edits(spark, data_dir))


NEW_PAGE_FOLLOWUP_SQL = """
WITH creations AS (
    SELECT title, wiki, event_time AS created_at, user_name AS creator, is_bot AS created_by_bot
    FROM edits WHERE is_new_page
    QUALIFY row_number() OVER (PARTITION BY title, wiki ORDER BY event_time, edit_id) = 1
), paired AS (
    SELECT c.*, event_time, user_name, delta_bytes,
           user_name <> '' AND user_name IS DISTINCT FROM creator AS by_other
    FROM creations c LEFT JOIN edits e ON e.title = c.title AND e.wiki = c.wiki AND NOT is_new_page
     AND event_time BETWEEN created_at AND created_at + INTERVAL 1 HOUR
)
SELECT title, wiki, created_at, creator, created_by_bot, count(event_time) AS followups,
       coalesce(sum(delta_bytes), 0)::BIGINT AS followup_bytes,
       count(DISTINCT user_name) FILTER (by_other) AS other_editors,
       min(event_time) FILTER (by_other) AS first_response_at
FROM paired GROUP BY ALL
"""


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of mutual reverts, which the spike rule can mistake for breaking news."""
    return editors.edit_wars(read_edits(spark, data_dir))


EDIT_WARS_SQL = """
WITH marked AS (
    SELECT *, coalesce(
        user_name <> '' AND lag(user_name) OVER article NOT IN ('', user_name)
        AND event_time <= lag(event_time) OVER article + INTERVAL 30 MINUTE
        AND delta_bytes <> 0 AND -delta_bytes::BIGINT = lag(delta_bytes) OVER article, false
    ) AS undoes
    FROM edits WINDOW article AS (PARTITION BY title, wiki ORDER BY event_time, edit_id)
), runs AS (
    SELECT *, count(*) FILTER (NOT undoes) OVER (
        PARTITION BY title, wiki ORDER BY event_time, edit_id) AS run
    FROM marked
)
SELECT min(edit_id) FILTER (NOT undoes) AS first_edit_id, title, wiki,
       min(event_time) AS started_at, max(event_time) AS ended_at, count(*) - 1 AS undos,
       count(DISTINCT user_name) AS editors, max(abs(delta_bytes::BIGINT)) AS bytes
FROM runs GROUP BY title, wiki, run HAVING undos >= 3
"""


def article_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by how editors move between them rather than by raw edit count."""
    return editors.article_attention_rank(read_edits(spark, data_dir))
