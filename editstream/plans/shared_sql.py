"""DuckDB common table expressions (CTEs) and SQL helpers shared by several queries."""

MINUTE_ROWS_CTE = """
minute_rows AS (
    SELECT date_trunc('minute', event_time) AS window_start, count(*) AS total_edits,
           count(*) FILTER (is_bot) AS bot_edits, count(*) FILTER (NOT is_bot) AS human_edits,
           count(*) FILTER (is_new_page) AS new_pages, count(DISTINCT user_name) AS unique_editors,
           arg_min(language, edit_id) AS top_language
    FROM edits GROUP BY 1
)"""

BATCH_GROUPS_CTE = """
batch_groups AS (
    SELECT batch_id, title, wiki, count(*) AS size, min(event_time) AS first_at,
           max(event_time) AS last_at, max(ingested_at) AS detected_at
    FROM edits GROUP BY ALL
)"""

SPIKE_MINUTES_CTE = """
spike_minutes AS (
    SELECT title, wiki, date_trunc('minute', event_time) AS window_start, count(*) AS size
    FROM edits GROUP BY ALL HAVING size >= 5
)"""

FIVE_MINUTE_START = "time_bucket(INTERVAL 5 MINUTE, event_time)"


def lookback_cutoff_sql(minutes: int) -> str:
    return f"(SELECT max(ingested_at) - INTERVAL {minutes} MINUTE FROM edits)"


def parse_iso_timestamp_sql(expr: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
    basic_to_extended_args = (
        r"'^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)', '\1-\2-\3T\4:\5:\6'"
    )
    expr = f"replace(regexp_replace({expr}, {basic_to_extended_args}), ',', '.')"
    return f"if(regexp_full_match({expr}, '{iso_pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def json_int_sql(json_expr: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT')"
        f" THEN try_cast(({json_expr} ->> '{path}') AS INT) END"
    )


def data_lines(frame_expr: str) -> str:
    return (
        "[regexp_replace(line, '^data: ?', '')"
        f" FOR line IN string_split({frame_expr}, chr(10)) IF starts_with(line, 'data:')]"
    )


FRAME_OUTCOMES_CTE = f"""
frame_payloads AS (
    SELECT *, coalesce(array_to_string({data_lines("frame")}, chr(10)), '') AS payload,
           CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM feed_frames
), frame_outcomes AS (
    SELECT *, CASE
        WHEN payload = '' THEN 'no_data'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(doc ->> '$.type', '') NOT IN ('edit', 'new') THEN 'other_type'
        WHEN json_type(doc, '$.namespace') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR try_cast(doc ->> '$.namespace' AS DOUBLE) IS DISTINCT FROM 0 THEN 'other_namespace'
        WHEN json_type(doc, '$.meta') <> 'OBJECT' OR json_type(doc, '$.length') <> 'OBJECT'
          OR json_type(doc, '$.wiki') <> 'VARCHAR' OR json_type(doc, '$.namespace') = 'DOUBLE'
          OR json_type(doc, '$.bot') NOT IN ('NULL', 'BOOLEAN')
          OR json_type(doc, '$.timestamp') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
          OR NOT list_has_all(['NULL', 'VARCHAR'], json_type(
                 doc, ['$.title', '$.user', '$.comment', '$.server_url', '$.meta.dt']))
          OR json_type(doc, '$.length.old') <> 'NULL' AND {json_int_sql("doc", "$.length.old")} IS NULL
          OR json_type(doc, '$.length.new') <> 'NULL' AND {json_int_sql("doc", "$.length.new")} IS NULL
        THEN 'bad_field' ELSE 'published' END AS outcome
    FROM frame_payloads
)"""


def _json_field_or_empty_sql(field: str) -> str:
    return (
        f"CASE WHEN json_exists(doc, '$.{field}') THEN doc ->> '$.{field}' ELSE '' END"
    )


PUBLISHED_CTE = f"""{FRAME_OUTCOMES_CTE}, published AS (
    SELECT frame_id, received_at,
           CASE WHEN (doc ->> '$.meta.dt') <> '' THEN doc ->> '$.meta.dt'
                WHEN (doc ->> '$.timestamp') SIMILAR TO '-?[0-9]{{1,10}}' THEN strftime(
                    make_timestamp((doc ->> '$.timestamp')::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%SZ')
                ELSE {_json_field_or_empty_sql("timestamp")} END AS event_time,
           {_json_field_or_empty_sql("title")} AS title, {_json_field_or_empty_sql("wiki")} AS wiki,
           coalesce(nullif(replace(wiki, 'wiki', ''), ''), 'en') AS language,
           {_json_field_or_empty_sql("user")} AS user_name,
           json_exists(doc, '$.bot') AND (doc ->> '$.bot') = 'true' AS is_bot,
           (doc ->> '$.type') = 'new' AS is_new_page,
           try(coalesce({json_int_sql("doc", "$.length.new")}, 0)
               - coalesce({json_int_sql("doc", "$.length.old")}, 0)) AS delta_bytes,
           left(coalesce(doc ->> '$.comment', ''), 200) AS comment,
           {_json_field_or_empty_sql("server_url")} AS server_url, 0 AS namespace
    FROM frame_outcomes WHERE outcome = 'published'
)"""

ACCEPTED_CTE = f"""
message_documents AS (
    SELECT *, try(decode(value)) AS text, CASE WHEN json_valid(text) THEN text END AS doc
    FROM topic_messages
), decoded AS (
    SELECT topic_partition, topic_offset, appended_at, value,
           time_bucket(INTERVAL 10 SECOND, appended_at) AS batch_start,
           {parse_iso_timestamp_sql("(doc ->> '$.event_time')")} AS event_time,
           doc ->> '$.title' AS title, doc ->> '$.wiki' AS wiki, doc ->> '$.language' AS language,
           doc ->> '$.user_name' AS user_name,
           CASE WHEN json_type(doc, '$.is_bot') = 'BOOLEAN'
                THEN (doc ->> '$.is_bot') = 'true' END AS is_bot,
           CASE WHEN json_type(doc, '$.is_new_page') = 'BOOLEAN'
                THEN (doc ->> '$.is_new_page') = 'true' END AS is_new_page,
           {json_int_sql("doc", "$.delta_bytes")} AS delta_bytes, doc ->> '$.comment' AS comment,
           doc ->> '$.server_url' AS server_url, {json_int_sql("doc", "$.namespace")} AS namespace,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN event_time IS NULL THEN 'event_time' WHEN title IS NULL THEN 'title'
                WHEN wiki IS NULL THEN 'wiki' WHEN language IS NULL THEN 'language'
                WHEN is_bot IS NULL THEN 'is_bot' WHEN is_new_page IS NULL THEN 'is_new_page'
           END AS reason
    FROM message_documents
), accepted AS (
    SELECT * EXCLUDE (value, reason) FROM decoded WHERE reason IS NULL
)"""

SIGHTINGS_CTE = f"""
distinct_polls AS (
    SELECT DISTINCT poll_id, lang, polled_at,
           CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc
    FROM poll_pages
), listed AS (
    SELECT poll_id, lang, polled_at, unnest(changes) AS item,
           (generate_subscripts(changes, 1) - 1)::INT AS list_position
    FROM (SELECT *, json_extract(doc, '$.query.recentchanges[*]') AS changes FROM distinct_polls)
), sightings AS (
    SELECT poll_id, list_position, lang, polled_at, item ->> '$.type' AS change_type,
           item ->> '$.title' AS title, item ->> '$.user' AS user_name,
           {json_int_sql("item", "$.oldlen")} AS oldlen, {json_int_sql("item", "$.newlen")} AS newlen,
           item ->> '$.comment' AS comment, item ->> '$.timestamp' AS change_timestamp,
           if(json_type(item, '$.flags') = 'ARRAY', list_contains(item ->> '$.flags[*]', 'bot'),
              contains(coalesce(item ->> '$.flags', ''), 'bot')) AS is_bot
    FROM listed
)"""

POLLED_EDITS_CTE = f"""{SIGHTINGS_CTE}, kept AS (
    SELECT * FROM sightings QUALIFY row_number() OVER (
        PARTITION BY lang, title, change_timestamp ORDER BY polled_at, poll_id, list_position) = 1
), polled_edits AS (
    SELECT poll_id, list_position, polled_at AS event_time, coalesce(title, '') AS title,
           lang || 'wiki' AS wiki, lang AS language, coalesce(user_name, '') AS user_name, is_bot,
           change_type IS NOT DISTINCT FROM 'new' AS is_new_page,
           try(coalesce(newlen, 0) - coalesce(oldlen, 0)) AS delta_bytes,
           left(coalesce(comment, ''), 500) AS comment
    FROM kept
)"""
