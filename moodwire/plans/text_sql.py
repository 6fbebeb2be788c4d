"""DuckDB SQL equivalents of the text queries that do not require stemming."""

from moodwire.plans.common_sql import tokens

TOKENIZE_POSTS = f"SELECT line_id, {tokens('text')} AS tokens FROM train_posts"

REMOVE_STOP_WORDS = f"""
    WITH posts AS (
        SELECT line_id, {tokens("text")} AS every_token,
               (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
        FROM train_posts)
    SELECT line_id, [t FOR t IN every_token IF NOT list_contains(stop_list, t)] AS tokens,
           (len(every_token) - len(tokens))::INT AS n_removed
    FROM posts
"""
