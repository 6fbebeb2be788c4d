"""A dashboard that is updated incrementally from a scoring session's output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.concurrency import map_concurrently
from moodwire.frames import explode_variants, create_small_dataframe
from moodwire.functions.labels import (
    sentiment_counts,
    sentiment_symbol,
    sum_sentiment_counts,
)
from moodwire.functions.strings import extract_city
from moodwire.functions.times import minute_start, format_utc
from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.selections import SavedViews
from moodwire.sources.sessions import BATCHES, POSTS, SessionStore
from moodwire.streaming.live_table import LiveTable, Report
from moodwire.streaming.reports import COUNT_MERGE_FUNCTIONS

PANELS = "live_panels"

_BATCHES_PER_PARTITION = 1_000
_HOUR_PREFIX_LENGTH = len("yyyy-MM-dd HH")


class LiveDashboard:
    """Maintains live tables under `folder`: one per report on a session's posts, plus latency."""

    def __init__(
        self,
        store: SessionStore,
        session_id: str,
        reports: Sequence[Report],
        folder: str,
    ):
        self._store, self._session_id = store, session_id
        sources = [
            *((POSTS, report) for report in reports),
            (BATCHES, build_latency_report()),
        ]
        self._tables = {
            report.name: (source, LiveTable(report, self._gained(source, []), folder))
            for source, report in sources
        }
        for _, table in self._tables.values():
            table.register()

    @property
    def last_batch_id(self) -> int:
        """The highest batch id merged into any of the tables, or -1 if there is none."""
        return max(table.last_batch_id for _, table in self._tables.values())

    def refresh(self, last_batch_id: int) -> None:
        """Update each table through `last_batch_id`, reading only the batches it has not merged."""

        def refresh_table(name: str) -> None:
            source, table = self._tables[name]
            pending_batch_ids = range(table.last_batch_id + 1, last_batch_id + 1)
            table.merge(self._gained(source, pending_batch_ids), last_batch_id)

        map_concurrently(self._store.spark, refresh_table, self._tables)

    def read(self, name: str) -> DataFrame:
        return self._tables[name][1].read()

    def _gained(self, source: str, batch_ids: Sequence[int]) -> DataFrame:
        return self._store.read_batches(source, self._session_id, batch_ids)


def build_panels_report(
    cities: DataFrame | None = None, views: DataFrame | None = None
) -> Report:
    """Build a report of sentiment counts per `panel` and `item`.

    The panels are 'total', 'minute', 'geo_tag', 'city' and 'view'. The total, the monitored cities
    and the saved views are included even if they have no posts.
    """
    saved_views = None if views is None else SavedViews(views)
    city_lookup = None if cities is None else broadcast_if_small(cities)

    def summarize(posts: DataFrame) -> DataFrame:
        counts = posts.groupBy(minute_start("event_time"), "place_name").agg(
            *sentiment_counts()
        )
        items = {
            "total": F.lit("all"),
            "minute": format_utc("minute_start", "yyyy-MM-dd HH:mm"),
            "geo_tag": F.col("place_name"),
        }
        if city_lookup is not None:
            counts = counts.join(
                city_lookup, extract_city(F.col("place_name")) == F.col("city"), "left"
            )
            items["city"] = F.col("city")
        entries = explode_variants(
            {"panel": F.lit(name), "item": item} for name, item in items.items()
        )
        panel_dfs = [
            counts.select(entries, *COUNT_MERGE_FUNCTIONS).dropna(subset="item")
        ]
        if saved_views:
            panel_dfs.append(_as_panel(saved_views.counts(posts), "view", "view_id"))
        return _sum_panel_counts(panel_dfs)

    def present(counts: DataFrame) -> DataFrame:
        total = create_small_dataframe(
            counts.sparkSession, [("total", "all")], "panel STRING, item STRING"
        )
        panel_dfs = [counts, total]
        for df, panel, item_col in [
            (cities, "city", "city"),
            (views, "view", "view_id"),
        ]:
            if df is not None:
                panel_dfs.append(_as_panel(df.select(item_col), panel, item_col))
        return _sum_panel_counts(panel_dfs)

    def get_partition_key() -> Column:
        hour = F.substring("item", 1, _HOUR_PREFIX_LENGTH)
        return F.when(F.col("panel") == "minute", hour).otherwise(F.col("panel"))

    return Report(
        PANELS,
        summarize,
        ["panel", "item"],
        COUNT_MERGE_FUNCTIONS,
        get_partition_key,
        present,
    )


def build_sample_report(seed: int, size: int = 20) -> Report:
    """Build a report sampling `size` random posts from the whole session, one table per seed."""

    def take_smallest(candidates: Column) -> Column:
        return F.slice(F.sort_array(candidates), 1, size)

    def summarize(posts: DataFrame) -> DataFrame:
        sort_key = F.xxhash64(F.lit(seed), "line_id").alias("ticket")
        keyed = posts.select(
            sort_key, sentiment_symbol(F.col("label")).alias("symbol"), "text"
        )
        sample = (
            keyed.orderBy("ticket")
            .limit(size)
            .agg(F.collect_list(F.struct("*")).alias("drawn"))
        )
        return sample.withColumn("shuffle", F.lit(seed))

    def present(df: DataFrame) -> DataFrame:
        exploded = df.select("shuffle", F.posexplode("drawn").alias("at", "post"))
        sample_no = (F.col("at") + 1).alias("sample_no")
        return exploded.select("shuffle", sample_no, "post.symbol", "post.text")

    merge_functions = {
        "drawn": lambda col: take_smallest(F.flatten(F.collect_list(col)))
    }
    name = f"live_sample_{seed}"
    return Report(
        name, summarize, ["shuffle"], merge_functions, lambda: F.lit(0), present
    )


def build_latency_report() -> Report:
    """Build a report of latency and cumulative post count per micro-batch in a session's log."""
    keys = ["session_id", "batch_id"]
    measures = ["written_at", "n_posts", "latency"]

    def present(batch_log: DataFrame) -> DataFrame:
        running_total = F.sum("n_posts").over(
            Window.partitionBy("session_id").orderBy("written_at")
        )
        return batch_log.select(
            *keys, "written_at", running_total.alias("posts_so_far"), "latency"
        )

    return Report(
        "live_latency",
        lambda batch_log: batch_log.select(*keys, *measures),
        keys,
        merges=dict.fromkeys(measures, F.max),
        locality=lambda: F.floor(F.col("batch_id") / _BATCHES_PER_PARTITION),
        present=present,
    )


def _as_panel(df: DataFrame, panel: str, item_col: str) -> DataFrame:
    return df.withColumns(
        {"panel": F.lit(panel), "item": F.col(item_col).cast("string")}
    ).drop(item_col)


def _sum_panel_counts(dfs: Sequence[DataFrame]) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy("panel", "item").agg(*sum_sentiment_counts())
