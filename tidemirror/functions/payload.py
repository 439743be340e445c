"""Payload text: UTF-8 decoding and blank detection."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters treated as white space around payloads and values.
WHITESPACE = " \t\n\r\f\u000b"

_BLANK = r"^[ \t\n\r\f\u000b]*$"


def decode_utf8(col: str | Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD and null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def is_blank(text: str | Column) -> Column:
    """True when the text is null, empty or only white space."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNull() | c.rlike(_BLANK)
