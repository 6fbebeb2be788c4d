"""Dashboard filters on city, geo-tags, keyword and subjects.

A filter is inactive if it is null, blank, empty or a list containing 'All'. City and keyword
matching ignores case and the filter's surrounding whitespace; geo-tags must match exactly.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import with_column_evaluated_once
from moodwire.functions.labels import (
    COUNT_COLUMNS,
    sentiment_counts,
    sum_sentiment_counts,
)
from moodwire.functions.strings import extract_city, normalise_name
from moodwire.functions.times import hour_start, minute_start
from moodwire.operators.joins import broadcast_if_small

ALL = "All"
# Size limit for the saved views' distinct keywords, which are sent to every task.
MAX_KEYWORD_BYTES = 4 * 1024**2

_UNSET = ""


@dataclass(frozen=True)
class PostFilter:
    """Dashboard filter values. Filtering on `subjects` requires a `subject` column."""

    city: str | None = None
    geo_tags: Sequence[str] | None = (ALL,)
    keyword: str | None = None
    subjects: Sequence[int | str] | None = (ALL,)


def filter_posts(posts: DataFrame, post_filter: PostFilter) -> DataFrame:
    """Return the posts matching all filters. Inactive filters are optimized out of the plan."""
    city, geo_tags, keyword = _normalize_filters(
        F.lit(post_filter.city).cast("string"),
        F.lit(list(post_filter.geo_tags or ())).cast("array<string>"),
        F.lit(post_filter.keyword).cast("string"),
    )
    place = F.col("place_name")
    return posts.filter(
        (city.isNull() | (extract_city(place) == city))
        & (geo_tags.isNull() | F.array_contains(geo_tags, place))
        & (keyword.isNull() | F.lower("text").contains(keyword))
        & _has_subject(post_filter.subjects)
    )


class SavedViews:
    """Counts posts for any number of saved views without cross joining posts and views.

    Each post is matched once per distinct keyword and aggregated by place. The counts are rolled up
    to city and global scope, then equi-joined to the views on scope and keyword.
    """

    def __init__(self, views: DataFrame):
        city, geo_tags, keyword = _normalize_filters(
            F.col("city"), F.col("geo_tags"), F.col("keyword")
        )
        keywords = views.select(keyword.alias("keyword")).dropna().distinct()
        if (
            keywords.agg(F.sum(F.octet_length("keyword"))).first()[0] or 0
        ) > MAX_KEYWORD_BYTES:
            raise ValueError(
                f"The views' keywords may hold at most {MAX_KEYWORD_BYTES:,} bytes"
            )
        self._keywords = sorted(word for (word,) in keywords.collect())
        tags_in_city = F.filter(
            geo_tags, lambda tag: city.isNull() | (extract_city(tag) == city)
        )
        scopes = F.coalesce(
            F.transform(tags_in_city, _tag_scope),
            F.array(F.coalesce(_city_scope(city), F.lit(_UNSET))),
        )
        keyword_key = F.coalesce(keyword, F.lit(_UNSET))
        join_keys = F.explode(scopes).alias("scope"), keyword_key.alias("keyword")
        self._wanted = broadcast_if_small(views.select("view_id", *join_keys))

    def counts(self, posts: DataFrame, *keys: str | Column) -> DataFrame:
        """Return sentiment counts by `view_id` and `keys`, for groups with a matching post."""
        group_cols = posts.select(*keys).columns
        place = F.col("place_name")
        keywords = F.from_json(F.lit(json.dumps(self._keywords)), "ARRAY<STRING>")
        matched = F.filter(
            keywords, lambda keyword: F.col("lower_text").contains(keyword)
        )
        scopes = F.array(
            _tag_scope(place), _city_scope(extract_city(place)), F.lit(_UNSET)
        )
        lower_text = F.lower("text") if self._keywords else F.lit(_UNSET)
        return (
            with_column_evaluated_once(posts, "lower_text", lower_text)
            .withColumn("keyword", F.explode(F.array_append(matched, _UNSET)))
            .groupBy("place_name", "keyword", *keys)
            .agg(*sentiment_counts())
            .withColumn("scope", F.explode(F.array_compact(scopes)))
            .groupBy("scope", "keyword", *group_cols)
            .agg(*sum_sentiment_counts())
            .join(self._wanted, ["scope", "keyword"])
            .groupBy("view_id", *group_cols)
            .agg(*sum_sentiment_counts())
        )

    def counts_per_minute(self, posts: DataFrame, *keys: str) -> DataFrame:
        """Return `counts` per minute, excluding posts with a null `event_time`."""
        return self.counts(
            posts.dropna(subset="event_time"), *keys, minute_start("event_time")
        )


def view_sentiment(posts: DataFrame, views: DataFrame) -> DataFrame:
    """Return sentiment counts for each view, including views with no matching posts."""
    return _fill_missing_views(SavedViews(views).counts(posts), views)


def subject_view_sentiment(posts: DataFrame, views: DataFrame) -> DataFrame:
    """Like `view_sentiment`, but also filter on `subjects`, matching IDs as exact strings."""
    subjects = F.col("subjects")
    is_match = ~_is_filter_active(subjects) | F.array_contains(
        subjects, F.col("subject").cast("string")
    )
    by_subject = SavedViews(views).counts(posts, "subject")
    matched = by_subject.join(views.select("view_id", subjects), "view_id").filter(
        is_match
    )
    return _fill_missing_views(
        matched.groupBy("view_id").agg(*sum_sentiment_counts()), views
    )


def subject_charts(
    posts: DataFrame, views: DataFrame, subject_filters: Sequence[Sequence[int | str]]
) -> DataFrame:
    """Return hourly sentiment counts for each view and subject filter.

    The `subjects` column holds the filter as a comma-separated string. Posts with a null
    `event_time` are counted under a null hour, so the hourly counts add up to the totals.
    """
    hourly_counts = SavedViews(views).counts(posts, "subject", hour_start("event_time"))
    conditions = {
        ",".join(map(str, ids or [ALL])): _has_subject(ids) for ids in subject_filters
    }
    filter_name = F.explode(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    matched = hourly_counts.withColumn("subjects", filter_name).dropna(
        subset="subjects"
    )
    return matched.groupBy("view_id", "subjects", "hour_start").agg(
        *sum_sentiment_counts()
    )


def _fill_missing_views(counts: DataFrame, views: DataFrame) -> DataFrame:
    return (
        views.select("view_id").join(counts, "view_id", "left").fillna(0, COUNT_COLUMNS)
    )


def _is_filter_active(values: Column) -> Column:
    matches_all = (F.size(values) <= 0) | F.array_contains(values, ALL).eqNullSafe(True)
    return values.isNotNull() & ~matches_all


def _has_subject(subjects: Sequence[int | str] | None) -> Column:
    if not subjects or ALL in subjects:
        return F.lit(True)
    return F.col("subject").isin(*map(int, subjects))


def _normalize_filters(
    city: Column, geo_tags: Column, keyword: Column
) -> tuple[Column, Column, Column]:
    """Normalize filter values for comparison. Inactive filters become null."""
    return (
        F.when(normalise_name(city) != "", normalise_name(city)),
        F.when(_is_filter_active(geo_tags), F.array_distinct(geo_tags)),
        F.when(normalise_name(keyword) != "", normalise_name(keyword)),
    )


def _tag_scope(place_name: Column) -> Column:
    return F.concat(F.lit("tag:"), place_name)


def _city_scope(city: Column) -> Column:
    return F.concat(F.lit("city:"), city)


def _world_scope() -> Column:
    return F.lit("world")
