"""Deterministic hash-based sampling, so task retries and batch replays select the same rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_BITS = 32
BUCKETS = 2**BUCKET_BITS


def portable_bucket(key: Column) -> Column:
    """Hash `key` uniformly into [0, `BUCKETS`) in a way that any engine can reproduce.

    The bucket is the first eight hex digits of the MD5 of the key cast to a string.
    """
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("long")


def fast_bucket(key: Column) -> Column:
    """Hash `key` uniformly into [0, `BUCKETS`), for samples that only Spark needs to reproduce."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BUCKET_BITS)


def is_held_out(key: Column, percent: int) -> Column:
    """Check whether `key` is in a deterministic holdout sample of `percent`% of the keys."""
    return portable_bucket(key) % 100 < percent
