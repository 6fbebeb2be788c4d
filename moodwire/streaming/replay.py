"""Replay recorded lines in micro-batches of a configurable size.

Spark's file source can only limit a micro-batch by whole files, and a recording may be one huge
file. These functions rewrite the lines, unchanged, into smaller files in the shared folder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.sources.tables import table_path
from moodwire.streaming.line_queue import get_files_per_batch
from moodwire.workspace import create_temp_folder


class Backlog(NamedTuple):
    """The `location` of the lines to stream and the number of files per micro-batch."""

    location: str
    per_batch: int


def get_batch_size(lines: DataFrame, portions: int) -> int:
    """Return the line count divided by `portions`, rounded up and at least 1."""
    return max(math.ceil(lines.count() / portions), 1)


def enqueue_in_batches(lines: DataFrame, portions: int) -> Backlog:
    """Rewrite recorded lines into files sized so that no micro-batch exceeds `get_batch_size`."""
    max_lines = get_batch_size(lines, portions)
    files_per_batch = get_files_per_batch(max_lines)
    location = table_path(create_temp_folder(lines.sparkSession, "backlog"), "lines")
    lines.write.option("maxRecordsPerFile", max_lines // files_per_batch).parquet(
        location
    )
    return Backlog(location, files_per_batch)


def simulate_arrivals(lines: DataFrame, portions: int) -> Iterator[str]:
    """Append recorded lines to one directory in `received_at` order, one batch at a time.

    Yields the directory after each batch. Batches are time ranges with similar line counts.
    """
    location = table_path(create_temp_folder(lines.sparkSession, "inbox"), "lines")
    arrival = F.unix_micros("received_at").cast("double")
    probabilities = [i / portions for i in range(1, portions)]
    bounds = lines.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    for lower, upper in pairwise([-math.inf, *bounds, math.inf]):
        lines.filter((arrival > lower) & (arrival <= upper)).write.parquet(
            location, mode="append"
        )
        yield location
