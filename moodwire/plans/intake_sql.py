"""DuckDB reference SQL for the ingestion queries."""

from __future__ import annotations

from moodwire.plans.common_sql import WHITE_SPACE, utc


def _json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def _json_number(value: str) -> str:
    is_number = f"json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN {value}::DOUBLE END"


def _parse_feed_time(text: str) -> str:
    pattern = r"[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}"
    parsed = f"try_strptime({text}[5:], '%b %d %H:%M:%S %z %Y')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {utc(parsed)} END"


_IS_BLANK = f"coalesce(regexp_full_match(line, '[{WHITE_SPACE}]*'), true)"

FEED = f"""
    documents AS (SELECT *, try_cast(line AS JSON) AS doc FROM feed_lines),
    parts AS (
        SELECT *, json_type(doc -> 'extended_tweet') IS NOT DISTINCT FROM 'OBJECT' AS is_extended,
               if(is_extended, (doc -> '$.extended_tweet.full_text'), (doc -> 'text')) AS chosen,
               if(is_extended, (doc -> 'extended_tweet'), doc) AS tagged,
               (doc ->> '$.place.bounding_box.type') = 'Polygon' AS is_polygon,
               try_cast((doc -> '$.place.bounding_box.coordinates[0]') AS DOUBLE[][]) AS ring
        FROM documents),
    flat AS (
        SELECT *, {_json_string("(doc -> 'created_at')")} AS created_at, {_json_string("chosen")} AS text,
               coalesce((tagged ->> '$.entities.hashtags[*].text'), []) AS hashtags,
               {_json_string("(doc -> '$.place.full_name')")} || ', '
                   || {_json_string("(doc -> '$.place.country')")} AS place_name,
               if(is_polygon, list_avg([vertex[1] FOR vertex IN ring]), ring[1][1]) AS lon,
               if(is_polygon, list_avg([vertex[2] FOR vertex IN ring]), ring[1][2]) AS lat,
               try_cast((doc ->> 'id') AS BIGINT) AS post_id
        FROM parts),
    feed AS (
        SELECT *, CASE WHEN {_IS_BLANK} THEN 'blank'
                       WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                       WHEN created_at IS NULL THEN 'no_created_at'
                       WHEN text IS NULL THEN 'no_text'
                       WHEN (doc ->> 'lang') = 'en' THEN 'kept'
                       ELSE 'other_language' END AS fate
        FROM flat)
"""
_QUARANTINED = "fate IN ('malformed', 'no_created_at', 'no_text')"

WIRE = f"""
    documents AS (SELECT *, try_cast(line AS JSON) AS doc FROM wire_lines),
    fields AS (
        SELECT line_id, {utc("received_at")} AS received_at,
               (doc ->> 'created_at') AS created_at, (doc ->> 'text') AS text,
               CASE WHEN json_type(doc -> 'hashtags') = 'ARRAY'
                    THEN (doc ->> '$.hashtags[*]') END AS hashtags,
               (doc ->> 'place_name') AS place_name,
               {_json_number("(doc -> 'lon')")} AS lon, {_json_number("(doc -> 'lat')")} AS lat
        FROM documents),
    messages AS (
        SELECT *, {_parse_feed_time("created_at")} AS event_time
        FROM fields WHERE created_at IS NOT NULL AND text IS NOT NULL)
"""

_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 6) + "$"
_RAW_FIELDS = ", ".join(
    f"regexp_extract(line, '{_RECORD_PATTERN}', {n})" for n in range(1, 7)
)
_CORPUS = f"""
    split AS (
        SELECT *, [{_RAW_FIELDS}] AS raw FROM corpus_lines WHERE NOT {_IS_BLANK}),
    unquoted AS (
        SELECT *,
               [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS field
        FROM split),
    records AS (
        SELECT *, CASE WHEN NOT regexp_matches(line, '{_RECORD_PATTERN}') THEN 'shape'
                       WHEN field[1] IS NOT NULL AND (NOT regexp_full_match(field[1], '-?[0-9]+')
                            OR try_cast(field[1] AS INT) IS NULL) THEN 'label'
                       WHEN field[2] IS NOT NULL AND (NOT regexp_full_match(field[2], '-?[0-9]+')
                            OR try_cast(field[2] AS BIGINT) IS NULL) THEN 'post_id' END AS reason
        FROM unquoted)
"""

FLATTEN_FEED = f"""
    WITH {FEED}
    SELECT line_id, created_at, text, hashtags, place_name, lon, lat FROM feed WHERE fate = 'kept'
"""

FEED_QUARANTINE = f"""
    WITH {FEED}
    SELECT line_id, {utc("received_at")} AS received_at, fate AS reason, line
    FROM feed WHERE {_QUARANTINED}
"""

FEED_INTAKE_COUNTS = f"""
    WITH {FEED}
    SELECT date_trunc('hour', {utc("received_at")}) AS hour_start,
           count(*) AS n_lines,
           count(*) FILTER (fate = 'blank') AS n_blank,
           count(*) FILTER ({_QUARANTINED}) AS n_quarantined,
           count(*) FILTER (fate = 'other_language') AS n_other_language,
           count(*) FILTER (fate = 'kept') AS n_kept,
           count(*) FILTER (fate = 'kept' AND is_extended) AS n_extended,
           count(place_name) FILTER (fate = 'kept') AS n_placed
    FROM feed GROUP BY ALL
"""

PARSE_WIRE_LINES = f"WITH {WIRE} SELECT * EXCLUDE (received_at) FROM messages"

BATCH_DIAGNOSTICS = f"""
    WITH {WIRE},
    batches AS (
        SELECT date_trunc('minute', {utc("lines.received_at")}) + INTERVAL 1 MINUTE AS written_at,
               count(text) AS n_posts, epoch(min(event_time))::BIGINT AS created_at_unix
        FROM wire_lines lines LEFT JOIN messages USING (line_id) GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY written_at) - 1 AS batch_id, *,
           epoch(written_at)::BIGINT - created_at_unix AS latency
    FROM batches
"""

LOAD_LABELLED_CSV = rf"""
    WITH {_CORPUS}
    SELECT line_id, file_name,
           try_cast(field[1] AS INT) AS label, try_cast(field[2] AS BIGINT) AS post_id,
           if(regexp_full_match(field[3], '\d{{4}}-\d\d-\d\d'),
              try_strptime(field[3], '%Y-%m-%d'), {_parse_feed_time("field[3]")}) AS posted_at,
           field[4] AS query_term, field[5] AS user_name, field[6] AS text
    FROM records WHERE reason IS NULL
"""

CORPUS_REJECTS = f"""
    WITH {_CORPUS} SELECT line_id, file_name, reason, line FROM records WHERE reason IS NOT NULL
"""
