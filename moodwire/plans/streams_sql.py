"""DuckDB reference SQL for the final results of streaming queries that do not score posts."""

from moodwire.plans.intake_sql import FEED, WIRE

STREAM_ACTIVITY = f"""
    WITH {WIRE}
    SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS n_posts,
           sum(count(*)) OVER (ORDER BY minute_start)::BIGINT AS total_posts
    FROM messages WHERE event_time IS NOT NULL GROUP BY minute_start
"""

STREAM_DEDUP_FEED = f"""
    WITH {FEED}, posts AS (SELECT post_id, created_at, text FROM feed WHERE fate = 'kept')
    SELECT DISTINCT * FROM posts WHERE post_id IS NOT NULL
    UNION ALL SELECT * FROM posts WHERE post_id IS NULL
"""
