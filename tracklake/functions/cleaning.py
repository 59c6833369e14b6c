"""Cleaning of values decoded from track files.

Track files store text as raw bytes (meant to be UTF-8), a missing float as
NaN, a missing text as an empty byte string and a missing year as 0. These
expressions turn them into typed, NULL-aware Spark values. All of them are
native Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as Python's str.strip() sees it: every Unicode
# White_Space character plus the information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: Column | str) -> Column:
    """Bytes to a string, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def strip_text(c: Column | str) -> Column:
    """Remove every NUL character, then surrounding Unicode white space."""
    no_nul = F.replace(_col(c), F.lit("\x00"), F.lit(""))
    return F.regexp_replace(no_nul, _EDGE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """Decoded, NUL-free, stripped text; empty text becomes NULL."""
    return F.nullif(strip_text(decode_text(c)), F.lit(""))


def join_key(c: Column | str) -> Column:
    """A decoded id usable as an equi-join key: cleaned, blank ids are NULL.

    NULL keys never match in an inner join, so blank ids never pair up.
    """
    return clean_text(c)


def clean_number(c: Column | str, dtype: str = "double") -> Column:
    """NaN becomes NULL, then the value is cast (doubles truncate to ints)."""
    col = _col(c)
    return F.when(~F.isnan(col), col).cast(dtype)


def clean_year(c: Column | str) -> Column:
    """A release year; missing, zero or negative years become NULL."""
    col = _col(c).cast("int")
    return F.when(col > 0, col)


def to_number(c: Column | str) -> Column:
    """Text to a double; anything unparsable becomes NULL."""
    return _col(c).try_cast("double")
