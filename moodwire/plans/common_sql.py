"""Fragments shared by the `*_sql` modules.

Those modules state the results of queries a second time, in plain SQL for DuckDB over views named
like the tables. The tests compare the two. No job runs this SQL.
"""

from __future__ import annotations

WHITE_SPACE = r"\s\x{0B}\x{85}\p{Z}"

SENTIMENT_COUNTS = """
    count(label) AS n_posts,
    count(*) FILTER (label = 0) AS n_negative,
    count(*) FILTER (label = 1) AS n_neutral,
    count(*) FILTER (label = 2) AS n_positive
"""


def utc(time: str) -> str:
    return f"make_timestamp(epoch_us({time}))"


def normalize_sql(text: str) -> str:
    return f"lower(trim({text}, ' ' || chr(9) || chr(10) || chr(13)))"


def tokens(text: str) -> str:
    token = (
        rf"https?://[^{WHITE_SPACE}]+|[@#][\p{{L}}0-9_]+|\p{{L}}+(?:[''-]\p{{L}}+)*"
        rf"|[0-9]+(?:[.,][0-9]+)*|[:;=]-?[()dp]|<3|[^{WHITE_SPACE}]"
    )
    return f"""list_filter(regexp_extract_all(lower(coalesce({text}, '')), '{token}'),
                           lambda token: NOT regexp_full_match(token, '[[:punct:]]'))"""
