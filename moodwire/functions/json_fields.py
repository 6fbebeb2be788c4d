"""Strict parsing of untrusted JSON lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def parse_envelope(line: Column, fields: str) -> Column:
    """Parse a line as a JSON object with the given fields; unwrap it with `extract_json_object`.

    On its own, `from_json` returns a row of nulls for a malformed line and ignores anything after
    the first value. To detect both, the line is wrapped in an array between two sentinels derived
    from its own hash, which it cannot forge. The array parses intact only if the line is exactly
    one JSON value. Fields of the wrong type become null.
    """
    sentinel = F.concat(F.lit('{"seal":'), F.xxhash64(line).cast("string"), F.lit("}"))
    envelope = F.concat(
        F.lit('{"list":['),
        sentinel,
        F.lit(","),
        line,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"list ARRAY<STRUCT<{fields}, seal BIGINT>>, doubtful STRING"
    return F.from_json(envelope, schema, _JSON_OPTIONS)


def extract_json_object(envelope: Column, line: Column) -> Column:
    """Return the parsed fields, or null if the line is not exactly one complete JSON object."""
    first, payload, last = (F.get(envelope["list"], i) for i in range(3))
    sentinels_match = (first["seal"] == last["seal"]) & (
        last["seal"] == F.xxhash64(line)
    )
    # Spark tolerates syntax errors within a field just as it does type mismatches. Re-parse the
    # rare lines flagged as corrupt records strictly to tell the two apart.
    is_valid_json = (
        envelope["doubtful"].isNull()
        | F.try_parse_json(envelope["doubtful"]).isNotNull()
    )
    return F.when(sentinels_match & is_valid_json, payload)


def string_value(value: Column) -> Column:
    """Return a VARIANT value as a string, or null if it is not a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
