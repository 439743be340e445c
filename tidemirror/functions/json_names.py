"""Replace single values inside JSON text and leave every other character as it is.

Parsing a message and writing it again would change numbers that no double
holds.  So values are found by their place in the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

# Numbers stay text: they are only skipped, and may have any length.
_value = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
_gap = re.compile(r"[ \t\n\r]*").match


def fields(text: str, at: int) -> Iterator[tuple[str, int, int]]:
    """Name, start and end of each value in the object that begins at ``at``; none if there is no object."""
    at = _gap(text, at).end()
    while text[at] in "{,":
        at = _gap(text, at + 1).end()
        if text[at] == "}":
            return
        name, at = _value(text, at)
        start = _gap(text, _gap(text, at).end() + 1).end()
        end = _value(text, start)[1]
        yield name, start, end
        at = _gap(text, end).end()


def items(text: str, at: int) -> Iterator[int]:
    """Start of each item in the array that begins at ``at``; of the value itself if it is no array."""
    if text[at] != "[":
        yield at
        return
    while text[at] in "[,":
        at = _gap(text, at + 1).end()
        if text[at] == "]":
            return
        yield at
        at = _gap(text, _value(text, at)[1]).end()


def without_names(text: str, positions: set[int], parts: tuple[str, ...] = ("data", "old"), field: str = "name") -> tuple[str, int]:
    """The message with ``field`` null in the elements of ``parts`` at ``positions``, and how many values that took."""
    spans = [(start, end) for part, at, _ in fields(text, 0) if part in parts
             for position, item in enumerate(items(text, at)) if position in positions and text[item] == "{"
             for name, start, end in fields(text, item) if name == field and text[start:end] != "null"]
    for start, end in reversed(spans):
        text = text[:start] + "null" + text[end:]
    return text, len(spans)
