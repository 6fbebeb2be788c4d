"""Limit the number of lines per micro-batch, regardless of input file size.

Spark's file source reads whole files, so one large file would defeat its rate limit. A staging
stream therefore copies the unparsed lines into a queue of small files for the expensive stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire.sources.lines import stream_lines
from moodwire.sources.tables import table_path
from moodwire.streaming.running import append_to_table

# Target lines per file; smaller files are not worth the overhead.
_LINES_PER_FILE = 5_000
_MAX_FILES_PER_BATCH = 64
_TABLE = "lines"


def get_files_per_batch(max_lines: int) -> int:
    """Return the number of files to split a micro-batch into, independent of cluster size."""
    if max_lines < 1:
        raise ValueError(
            f"A micro-batch must have room for at least one line, got {max_lines}"
        )
    return min(math.ceil(max_lines / _LINES_PER_FILE), _MAX_FILES_PER_BATCH)


class LineQueue:
    """A file-backed queue that delivers at most `max_lines` lines per micro-batch.

    Each line is enqueued exactly once, even across restarts. Queued files are never resized, so
    lowering the limit only affects lines that arrive afterwards.
    """

    def __init__(self, folder: str, max_lines: int):
        self._folder = folder
        self._per_batch = get_files_per_batch(max_lines)
        self._lines_per_file = max_lines // self._per_batch

    def fill(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start writing a stream of lines to the queue."""
        return append_to_table(
            lines, self._folder, _TABLE, interval, self._lines_per_file
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the queued lines as a stream. Call `fill` first to create the queue."""
        return stream_lines(spark, table_path(self._folder, _TABLE), self._per_batch)
