"""A versioned report table that a stream updates atomically, so readers never see partial writes.

    <folder>/<name>/rows/<batch>-<unique>/   data files for the partitions that a batch changed
                   /versions/<batch>.json    manifest mapping each partition to its data directory

Data files are never overwritten. A batch is committed when its small manifest is published, so a
crash at any point causes neither data loss nor double counting.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.concurrency import map_concurrently
from moodwire.frames import create_small_dataframe
from moodwire.sources import files
from moodwire.streaming.running import start
from moodwire.workspace import cached

logger = logging.getLogger(__name__)

# A version stays readable until this many newer ones have been committed.
RETAINED_VERSIONS = 10

# Bounds the manifest size and the list of changed partitions, however scattered event times are.
_N_PARTS = 1024
_PART, _ORIGIN = "table_part", "table_origin"


@dataclass(frozen=True)
class Report:
    """An aggregation that can be computed incrementally, batch by batch.

    `summarize` aggregates posts by `keys`. `merges` maps each measure to the aggregate function
    that combines its partial values. `locality` derives a partition key, such as the hour, from the
    keys to colocate rows that tend to change together. `present` adds derived data at read time.
    """

    name: str
    summarize: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]
    locality: Callable[[], Column]
    present: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)


@dataclass(frozen=True)
class _TableVersion:
    batch_id: int
    schema: str
    origins: Mapping[str, str]

    def rows(
        self, spark: SparkSession, root: str, parts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read this version's rows from the given partitions, or from all if `parts` is None."""
        selected_parts = self.origins.keys() & (
            self.origins if parts is None else parts
        )
        if not selected_parts:
            return create_small_dataframe(spark, [], self.schema)
        paths = sorted({f"{root}/rows/{self.origins[part]}" for part in selected_parts})
        df = spark.read.schema(f"{self.schema}, {_ORIGIN} STRING").parquet(*paths)
        manifest_entries = [f"{self.origins[part]}/{part}" for part in selected_parts]
        return df.filter(F.concat_ws("/", _ORIGIN, _PART).isin(manifest_entries)).drop(
            _ORIGIN
        )


class LiveTable:
    """Merges batches of posts into a report table under `folder`, exposed as SQL view `<name>`.

    The table itself is the state, so posts can be arbitrarily late and no state grows in memory.
    `posts` is the stream that `start` consumes, or any DataFrame with the schema of the batches.
    """

    def __init__(self, report: Report, posts: DataFrame, folder: str):
        self._report = report
        self._posts = posts
        self._spark = posts.sparkSession
        self._root = f"{folder}/{report.name}"
        empty_df = create_small_dataframe(
            self._spark, [], posts.schema.toNullable().toDDL()
        )
        self._empty = _TableVersion(
            -1, self._summarize(empty_df).schema.toNullable().toDDL(), {}
        )
        self._own_versions: deque[_TableVersion] = deque()
        self._own_origins: set[str] = set()

    @property
    def last_batch_id(self) -> int:
        """The id of the last merged batch, or -1 if there is none."""
        return self._current().batch_id

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start a dedicated stream for this table, or resume it from its checkpoint."""
        return start_live_table_stream(
            self._posts, [self], f"{self._root}/progress", interval
        )

    def read(self) -> DataFrame:
        """Read the report as of the last merged batch."""
        return self._report.present(
            self._current().rows(self._spark, self._root).drop(_PART)
        )

    def register(self) -> None:
        """Register the current version as a temporary SQL view."""
        self.read().createOrReplaceTempView(self._report.name)

    def merge(self, posts: DataFrame, batch_id: int) -> None:
        """Upsert a batch's aggregates into the table, skipping batches that are already merged."""
        report, previous = self._report, self._current()
        if batch_id <= previous.batch_id:
            return
        data_dir = f"{batch_id}-{uuid.uuid4().hex}"
        n_tasks = self._spark.sparkContext.defaultParallelism
        with cached(self._summarize(posts).coalesce(n_tasks)) as updates:
            parts = [str(part) for part in updates.agg(F.collect_set(_PART)).first()[0]]
            combined = updates.unionByName(
                previous.rows(self._spark, self._root, parts)
            )
            measures = (
                merge_fn(name).alias(name) for name, merge_fn in report.merges.items()
            )
            merged = (
                combined.groupBy(*report.keys, _PART).agg(*measures).coalesce(n_tasks)
            )
            merged.withColumn(_ORIGIN, F.lit(data_dir)).write.parquet(
                f"{self._root}/rows/{data_dir}"
            )
        version = _TableVersion(
            batch_id,
            previous.schema,
            {**previous.origins, **dict.fromkeys(parts, data_dir)},
        )
        files.publish_text(
            self._spark, self._version_file(version), json.dumps(asdict(version))
        )
        self.register()
        self._retire_own_files(version, data_dir)
        logger.info("Table %s merged batch %d", report.name, batch_id)

    def _summarize(self, posts: DataFrame) -> DataFrame:
        partition_id = F.pmod(F.hash(self._report.locality()), F.lit(_N_PARTS))
        return self._report.summarize(posts).withColumn(_PART, partition_id)

    def _current(self) -> _TableVersion:
        return _read_latest_version(self._spark, self._root) or self._empty

    def _version_file(self, version: _TableVersion) -> str:
        return f"{self._root}/versions/{version.batch_id:019d}.json"

    def _retire_own_files(self, version: _TableVersion, data_dir: str) -> None:
        """Delete files written by this instance once no retained version references them."""
        self._own_versions.append(version)
        self._own_origins.add(data_dir)
        while len(self._own_versions) > RETAINED_VERSIONS:
            files.remove(self._spark, self._version_file(self._own_versions.popleft()))
        referenced = {
            name
            for retained in self._own_versions
            for name in retained.origins.values()
        }
        for stale_dir in self._own_origins - referenced:
            files.remove(self._spark, f"{self._root}/rows/{stale_dir}")
        self._own_origins &= referenced


def start_live_table_stream(
    posts: DataFrame,
    tables: Sequence[LiveTable],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start one stream that computes each micro-batch once and merges it into all the tables."""

    def merge_all(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) if len(tables) > 1 else nullcontext():
            map_concurrently(
                batch.sparkSession, lambda table: table.merge(batch, batch_id), tables
            )

    for table in tables:
        table.register()
    return start(posts.writeStream.foreachBatch(merge_all), checkpoint_dir, interval)


def read_live_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the keys and measures of a live table's latest version from any Spark application."""
    version = _read_latest_version(spark, f"{folder}/{name}")
    if version is None:
        raise FileNotFoundError(f"{folder} holds no published table {name}")
    return version.rows(spark, f"{folder}/{name}").drop(_PART)


def _read_latest_version(spark: SparkSession, root: str) -> _TableVersion | None:
    manifests = files.glob_paths(spark, f"{root}/versions/*.json")
    return (
        _TableVersion(**json.loads(files.read_text(spark, manifests[-1])))
        if manifests
        else None
    )
