"""Volume and sentiment by place. Map-side aggregation limits skew from high-volume places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from moodwire.functions.geo import is_located
from moodwire.functions.labels import sentiment_counts, sum_sentiment_counts
from moodwire.functions.strings import extract_city
from moodwire.operators.joins import join_lookup


def geo_tag_sentiment(posts: DataFrame) -> DataFrame:
    """Return each geo-tag's sentiment counts and the mean coordinates of its geolocated posts."""
    has_coords = is_located(F.col("lon"), F.col("lat"))
    return _group_by_place(posts).agg(
        *sentiment_counts(),
        F.count_if(has_coords).alias("n_located"),
        *(
            F.avg(F.when(has_coords, F.col(axis))).alias(axis)
            for axis in ("lon", "lat")
        ),
    )


def grid_cell(degrees: float = 1.0) -> list[Column]:
    """Return grid indices `cell_lon` and `cell_lat`, relative to the prime meridian and equator."""
    return [
        F.floor(F.col(a) / degrees).cast("int").alias(f"cell_{a}")
        for a in ("lon", "lat")
    ]


def geo_grid(posts: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Return sentiment and distinct geo-tag counts for each `grid_cell` with a geolocated post."""
    geolocated = posts.filter(is_located(F.col("lon"), F.col("lat")))
    place_counts = geolocated.groupBy(*grid_cell(degrees), "place_name").agg(
        *sentiment_counts()
    )
    return place_counts.groupBy("cell_lon", "cell_lat").agg(
        *sum_sentiment_counts(), F.count("place_name").alias("n_places")
    )


def filter_by_cities(posts: DataFrame, cities: DataFrame) -> DataFrame:
    """Filter posts to the given cities and add a `city` column.

    `cities` must not contain duplicates. `posts` may be a streaming DataFrame.
    """
    return join_lookup(
        posts.withColumn("city", extract_city(F.col("place_name"))), cities, "city"
    )


def city_sentiment(posts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return sentiment counts for every monitored city, including cities with no posts."""
    place_counts = _group_by_place(posts).agg(*sentiment_counts())
    place_counts = place_counts.withColumn("city", extract_city(F.col("place_name")))
    return (
        cities.join(place_counts, "city", "left")
        .groupBy("city")
        .agg(*sum_sentiment_counts())
    )


def _group_by_place(posts: DataFrame) -> GroupedData:
    return posts.filter(F.col("place_name").isNotNull()).groupBy("place_name")
