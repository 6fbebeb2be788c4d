"""Helpers for building small synthetic test corpora."""

import random
import string

from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    score features label row spans risky text_key longest kept rank salt count bucket sketch
    probability prediction found rejected_by host folder words
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba do fi gu ka le mo nu pa ri so tü ve wa yé zo".split()


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def make_text(seed, n_words=60):
    return " ".join(words(seed, n_words))


def make_edge_case_rows(first_id=9_000):
    """Return rows covering null, empty, blank and long text, a null ID, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ÄB 𝐚😀\u00a0c\x00d",
        make_text("long", 60_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_id = first_id + len(rows)
    return [
        *rows,
        (None, make_text("no id")),
        *[(duplicate_id, make_text("twice"))] * 2,
        (duplicate_id, make_text("other")),
    ]


def make_dataframe(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("mine")))


def assert_columns_preserved(result_df):
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = result_df.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return [tuple(row[:2]) for row in rows]
