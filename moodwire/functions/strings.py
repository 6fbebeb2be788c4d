"""String normalisation for names and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace to trim from names entered in a form or read from a file.
TRIM_CHARS = " \t\r\n"


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def normalise_name(text: Column) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(F.btrim(text, F.lit(TRIM_CHARS)))


def extract_city(place_name: Column) -> Column:
    """Extract the normalised city from a geotag such as 'City, Region, Country'."""
    return normalise_name(F.substring_index(place_name, ",", 1))
