"""Text predicates and clean-ups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.config import MISSING_TEXT

# A decimal number: optional sign, digits, optional fractional part. No spaces, no exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Leading or trailing white space, Unicode-aware (trim() removes only the space character).
EDGE_SPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: str | Column, needle: str = MISSING_TEXT) -> Column:
    """True when the value contains the missing marker (case-sensitive); null for null."""
    return _col(c).contains(needle)


def null_if_missing(c: str | Column, needle: str = MISSING_TEXT) -> Column:
    """The value, or null when it contains the missing marker."""
    c = _col(c)
    return F.when(~c.contains(needle), c)


def is_decimal_number(c: str | Column) -> Column:
    """True when the text is a plain decimal number (see ``DECIMAL_PATTERN``)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer_number(c: str | Column) -> Column:
    """True when the text is a plain integer (see ``INTEGER_PATTERN``)."""
    return _col(c).rlike(INTEGER_PATTERN)


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space, including newlines and tabs."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def strip_tokens(c: str | Column, tokens: Iterable[str]) -> Column:
    """Delete every occurrence of each token, one token after the other, in the given order."""
    out = _col(c)
    for token in tokens:
        out = F.replace(out, F.lit(token), F.lit(""))
    return out


def parse_grouped_int(c: str | Column) -> Column:
    """Parse an integer written with thousands commas, such as ``1,234,567``; null when not one."""
    digits = F.regexp_replace(strip_text(c), ",", "")
    return F.when(digits.rlike(INTEGER_PATTERN), digits.try_cast("long"))


def name_words(c: str | Column) -> Column:
    """A name's words in lower case and sorted, without anything but letters and digits."""
    words = F.split(F.trim(F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_join(F.array_sort(words), " ")
