"""DuckDB reference SQL for the dashboard queries."""

from moodwire.plans.common_sql import SENTIMENT_COUNTS, normalize_sql, tokens, utc

_POSTS = f"(SELECT * REPLACE ({utc('event_time')} AS event_time) FROM session_posts)"
_BATCHES = f"""(
    SELECT * REPLACE ({utc("written_at")} AS written_at),
           floor(epoch(written_at))::BIGINT - created_at_unix AS latency
    FROM session_batches)
"""
_POST_CITY = normalize_sql("split_part(place_name, ',', 1)")
_IS_LOCATED = (
    "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT isnan(lon + lat)"
)
_SESSION_RUNNING_TOTAL = (
    "sum(n_posts) OVER (PARTITION BY session_id ORDER BY minute_start)::BIGINT"
)

REFRESH_DASHBOARD = f"""
    WITH events AS (
        SELECT session_id, event_time AS moment, label FROM {_POSTS} WHERE event_time IS NOT NULL
        UNION ALL BY NAME SELECT session_id, written_at AS moment, latency FROM {_BATCHES}),
    minutes AS (
        SELECT session_id, date_trunc('minute', moment) AS minute_start, {SENTIMENT_COUNTS},
               max(latency) AS max_latency
        FROM events GROUP BY ALL)
    SELECT * EXCLUDE (max_latency), {_SESSION_RUNNING_TOTAL} AS total_posts, max_latency FROM minutes
"""

READ_SESSION = f"""
    SELECT * FROM {_POSTS} WHERE session_id = (SELECT max(session_id) FROM session_posts)
"""

SENTIMENT_TOTALS = (
    f"SELECT session_id, {SENTIMENT_COUNTS} FROM session_posts GROUP BY ALL"
)

SENTIMENT_RIVER = f"""
    WITH shares AS (
        SELECT session_id, date_trunc('minute', event_time) AS minute_start, shown,
               count(*) FILTER (label = shown) AS n_posts, count(*) AS n_minute
        FROM (SELECT *, unnest([0, 1, 2]) AS shown FROM {_POSTS})
        WHERE event_time IS NOT NULL AND label IN (0, 1, 2) GROUP BY ALL)
    SELECT session_id, minute_start, shown AS label, n_posts,
           100 * n_posts / n_minute AS percent_of_minute,
           sum(n_posts) OVER (PARTITION BY session_id, shown ORDER BY minute_start)::BIGINT
               AS total_posts
    FROM shares
"""

ACTIVITY_PER_MINUTE = f"""
    SELECT *, {_SESSION_RUNNING_TOTAL} AS total_posts
    FROM (SELECT session_id, date_trunc('minute', event_time) AS minute_start, count(*) AS n_posts
          FROM {_POSTS} WHERE event_time IS NOT NULL GROUP BY ALL)
"""

GEO_TAG_SENTIMENT = f"""
    SELECT place_name, {SENTIMENT_COUNTS}, count(*) FILTER (is_located) AS n_located,
           avg(lon) FILTER (is_located) AS lon, avg(lat) FILTER (is_located) AS lat
    FROM (SELECT *, {_IS_LOCATED} AS is_located FROM session_posts)
    WHERE place_name IS NOT NULL GROUP BY place_name
"""

GEO_GRID = f"""
    SELECT floor(lon)::INT AS cell_lon, floor(lat)::INT AS cell_lat, {SENTIMENT_COUNTS},
           count(DISTINCT place_name) AS n_places
    FROM session_posts WHERE {_IS_LOCATED} GROUP BY ALL
"""

CITY_SENTIMENT = f"""
    SELECT city, {SENTIMENT_COUNTS}
    FROM (SELECT DISTINCT {normalize_sql("line")} AS city FROM city_names)
    LEFT JOIN session_posts ON city = {_POST_CITY}
    WHERE city <> '' GROUP BY city
"""

_MATCHES_VIEW = f"""
    (coalesce({normalize_sql("city")}, '') = '' OR {normalize_sql("city")} = {_POST_CITY})
    AND (coalesce(len(geo_tags), 0) = 0 OR list_contains(geo_tags, 'All')
         OR list_contains(geo_tags, place_name))
    AND (coalesce({normalize_sql("keyword")}, '') = '' OR contains(lower(text), {normalize_sql("keyword")}))
"""

VIEW_SENTIMENT = f"""
    SELECT view_id, {SENTIMENT_COUNTS}
    FROM dashboard_views LEFT JOIN session_posts ON {_MATCHES_VIEW} GROUP BY view_id
"""

VIEW_RIVER = f"""
    SELECT view_id, session_id, date_trunc('minute', event_time) AS minute_start,
           count(*) AS n_posts,
           100 * avg((label = 0)::INT) AS percent_negative,
           100 * avg((label = 1)::INT) AS percent_neutral,
           100 * avg((label = 2)::INT) AS percent_positive
    FROM dashboard_views JOIN {_POSTS} ON {_MATCHES_VIEW}
    WHERE event_time IS NOT NULL GROUP BY ALL
"""

FILTERED_POSTS = f"""
    SELECT session_id, event_time, place_name, label, text
    FROM {_POSTS} WHERE {_POST_CITY} = 'marrowvale' AND contains(lower(text), 'train')
"""

KEYWORD_SENTIMENT = f"""
    WITH keywords AS (
        SELECT DISTINCT array_to_string({tokens("keyword")}, ' ') AS keyword FROM dashboard_views),
    posts AS (SELECT *, array_to_string({tokens("text")}, ' ') AS wording FROM {_POSTS})
    SELECT keyword, date_trunc('hour', event_time) AS hour_start, {SENTIMENT_COUNTS}
    FROM keywords JOIN posts ON contains(' ' || wording || ' ', ' ' || keyword || ' ')
    WHERE keyword <> '' AND event_time IS NOT NULL GROUP BY ALL
"""


def _kl_divergence(share: str) -> str:
    return f"""(if({share} > 0, {share} * ln({share} / pooled), 0)
                + if({share} < 1, (1 - {share}) * ln((1 - {share}) / (1 - pooled)), 0))"""


KEYWORD_ALERTS = f"""
    WITH hours AS ({KEYWORD_SENTIMENT}),
    compared AS (
        SELECT keyword, now.hour_start, now.n_posts, now.n_negative / now.n_posts AS negative_share,
               sum(past.n_negative) / sum(past.n_posts) AS usual_share, sum(past.n_posts) AS n_past,
               (now.n_negative + sum(past.n_negative)) / (now.n_posts + n_past) AS pooled
        FROM hours now JOIN hours past USING (keyword) WHERE past.hour_start < now.hour_start
        GROUP BY keyword, now.hour_start, now.n_posts, now.n_negative),
    tested AS (
        SELECT * EXCLUDE (n_past, pooled),
               sqrt(2 * abs(n_posts * {_kl_divergence("negative_share")}
                            + n_past * {_kl_divergence("usual_share")})) AS z_score,
               if(negative_share > usual_share, exp(-z_score * z_score / 2), 1) AS p_value
        FROM compared),
    ranked AS (SELECT p_value, cume_dist() OVER (ORDER BY p_value) AS share FROM tested)
    SELECT * FROM tested
    WHERE p_value <= (SELECT max(p_value) FROM ranked WHERE p_value <= 0.05 * share)
"""

ATTENUATION_ADVICE = f"""
    SELECT session_id, max(n_posts) AS peak_posts,
           count(*) FILTER (n_posts > 100) AS n_overloaded_minutes,
           nullif(least(greatest(ceil(log2(peak_posts / 100)), 0), 16), 16)::INT AS attenuation
    FROM ({ACTIVITY_PER_MINUTE}) GROUP BY session_id
"""

HASHTAG_SENTIMENT = f"""
    SELECT hashtag, {SENTIMENT_COUNTS}, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM (SELECT *, unnest(list_distinct([lower(tag) FOR tag IN hashtags])) AS hashtag
          FROM {_POSTS})
    WHERE hashtag <> '' GROUP BY hashtag
"""

LATENCY_SERIES = f"""
    SELECT session_id, batch_id, written_at,
           sum(n_posts) OVER (PARTITION BY session_id ORDER BY written_at)::BIGINT AS posts_so_far,
           latency
    FROM {_BATCHES}
"""

SESSION_OVERVIEW = f"""
    WITH entries AS (
        SELECT session_id, text, event_time FROM {_POSTS}
        UNION ALL BY NAME
        SELECT session_id, count(*) AS n_entries, sum(n_posts) AS n_posts
        FROM session_batches GROUP BY session_id, batch_id)
    SELECT session_id, try_strptime(session_id, '%Y%m%d-%H%M%S') AS started_at,
           count(text) AS n_stored, min(event_time) AS first_event, max(event_time) AS last_event,
           count(n_entries) AS n_batches, count(*) FILTER (n_entries > 1) AS n_replayed,
           coalesce(sum(n_posts), 0)::BIGINT AS n_logged, n_logged - n_stored AS n_missing
    FROM entries GROUP BY session_id
"""
