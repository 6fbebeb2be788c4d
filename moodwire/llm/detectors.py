"""Regex detectors for personal data (PII) that can be recognised by format alone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.llm.expressions import find_match_spans, find_matches, total


@dataclass(frozen=True)
class Detector:
    """Detect entities of one `kind` as the leftmost, non-overlapping matches of `pattern`.

    A match that fails `is_valid` is dropped, and its span is not searched again. Texts that do not
    contain `marker` cannot match and are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None
    marker: str = ""

    def find(self, text: Column) -> Column:
        """Return the entity spans in `text`, in the format of `find_match_spans`."""
        spans = F.when(
            text.contains(self.marker), find_match_spans(text, self.pattern)
        ).otherwise(F.array())
        if self.is_valid is None:
            return spans
        return F.filter(spans, lambda span: self.is_valid(span["value"]))


def _count_digits(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]"))


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(char: Column, position: Column) -> Column:
        digit = char.cast("int")
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    checksum = total(F.transform(F.reverse(find_matches(value, "[0-9]")), luhn_term))
    return _count_digits(value).between(14, 19) & (checksum % 10 == 0)


# Quantifiers are possessive, and matches start only at the start of a run or the end of the last
# match. This avoids quadratic time and stack overflows on long runs without changing the matches.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
EMAIL = Detector(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    marker="@",
)
IP = Detector(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
)
CARD = Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number)
PHONE = Detector(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: _count_digits(v).between(10, 15), "+"
)

DETECTORS = (EMAIL, IP, CARD, PHONE)
