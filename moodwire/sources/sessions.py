"""Storage for scoring sessions: one folder per session, with a Parquet folder per table.

    <root>/session=20240309-221507/table=posts/[batch=7/]part-*.parquet
                                  /table=batches/...       micro-batch log
                                  /table=quarantine/...    invalid input lines
                                  /progress/               streaming checkpoint
                                  /queue/                  queued input, if batches have a line limit

Streams and bulk loads share this layout, so the dashboard reads both the same way. Every row
stores its `session_id`; nothing is inferred from folder names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.sources import files
from moodwire.sources.lines import is_parquet
from moodwire.sources.tables import SCHEMAS, repartition_if_small

POSTS = "posts"
BATCHES = "batches"
QUARANTINE = "quarantine"
# Columns missing from a session's files are read as null.
_STORED_SCHEMAS = {
    POSTS: SCHEMAS["session_posts"]
    + ", line_id BIGINT, received_at TIMESTAMP, post_id BIGINT, "
    "created_at STRING, created_at_unix BIGINT, probability DOUBLE, subject INT, old_label INT, "
    "user_name STRING, batch_id BIGINT",
    BATCHES: SCHEMAS["session_batches"] + ", latency BIGINT",
    QUARANTINE: "session_id STRING, batch_id BIGINT, line_id BIGINT, received_at TIMESTAMP, "
    "reason STRING, line STRING",
}
# The folder name that Spark gives to an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SessionStore:
    """Reads and writes the scoring sessions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def session_ids(self) -> list[str]:
        """Return the stored session ids in lexicographic order, which is also start-time order."""
        return sorted(self._folders())

    def latest_session_id(self) -> str | None:
        return max(self._folders(), default=None)

    def new_session_id(self) -> str:
        """Generate an id from the current UTC time, adding one second until it is unique."""
        existing_sessions = self._folders()
        start_time = datetime.now(timezone.utc)
        while (session_id := f"{start_time:%Y%m%d-%H%M%S}") in existing_sessions:
            start_time += timedelta(seconds=1)
        return session_id

    def read(self, table: str, session_id: str | None = None) -> DataFrame:
        """Read a table across all sessions, or scan only the partition for `session_id`."""
        folder = (
            f"{self.root}/session=*"
            if session_id is None
            else self._folders().get(session_id)
        )
        paths = (
            files.glob_paths(self.spark, f"{folder}/table={table}") if folder else []
        )
        return self._scan(table, paths)

    def read_batches(
        self, table: str, session_id: str, batch_ids: Iterable[int]
    ) -> DataFrame:
        """Read the given micro-batches of a table, scanning only their partitions."""
        return self._scan(
            table,
            [self._batch_folder(table, session_id, batch_id) for batch_id in batch_ids],
        )

    def write(self, table: str, df: DataFrame) -> None:
        """Overwrite `table` for the sessions in `df`, leaving all other sessions unchanged.

        Each task writes its own files, so no shuffle is needed regardless of session size.
        """
        output_df = df.withColumns(
            {"session": F.col("session_id"), "table": F.lit(table)}
        )
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.root, mode="overwrite", partitionBy=["session", "table"])

    def write_batch(
        self, table: str, df: DataFrame, session_id: str, batch_id: int
    ) -> DataFrame:
        """Write one micro-batch to a session's table and return it as read back from storage.

        Each batch overwrites its own partition, so retrying after a crash is idempotent.
        """
        folder = self._batch_folder(table, session_id, batch_id)
        output_df = df.withColumns(
            {"session_id": F.lit(session_id), "batch_id": F.lit(batch_id).cast("long")}
        )
        output_df.write.parquet(folder, mode="overwrite")
        return df.sparkSession.read.schema(output_df.schema).parquet(folder)

    def progress_folder(self, session_id: str) -> str:
        """Return the checkpoint location of the stream that writes this session."""
        return f"{self._stream_folder(session_id)}/progress"

    def queue_folder(self, session_id: str) -> str:
        """Return the session's input queue folder, used when micro-batches have a line limit."""
        return f"{self._stream_folder(session_id)}/queue"

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], _STORED_SCHEMAS[table])
        return self.spark.read.schema(_STORED_SCHEMAS[table]).parquet(
            *paths, recursiveFileLookup=True
        )

    def _batch_folder(self, table: str, session_id: str, batch_id: int) -> str:
        return f"{self._stream_folder(session_id)}/table={table}/batch={batch_id}"

    def _stream_folder(self, session_id: str) -> str:
        if not re.fullmatch(r"[\w-]+", session_id, re.ASCII):
            raise ValueError(
                f"A session id may hold only letters, digits, _ and -: {session_id!r}"
            )
        return f"{self.root}/session={session_id}"

    def _folders(self) -> dict[str, str]:
        paths = files.glob_paths(self.spark, f"{self.root}/session=*")
        names = (unquote(path.rpartition("/session=")[2]) for path in paths)
        return {
            "" if name == _HIVE_DEFAULT_PARTITION else name: path
            for name, path in zip(names, paths)
        }


def read_posts(spark: SparkSession, location: str) -> DataFrame:
    """Read posts for text processing from a Parquet table or all sessions under a root folder."""
    if not is_parquet(location):
        return SessionStore(spark, location).read(POSTS)
    return repartition_if_small(
        spark.read.schema(SCHEMAS["session_posts"]).parquet(location), location
    )
