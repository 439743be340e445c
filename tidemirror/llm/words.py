"""Cut texts into words exactly as the tokenizers library does.

Python's Unicode tables and those of the library differ in a few characters.
Texts with such a character, or with one beyond the basic plane, are cut by
the library itself; all others by an equal pattern here, which is faster.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Regex, pre_tokenizers

# White space as Unicode defines it, which is what \s means in vocabulary files.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BASIC_PLANE = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))


def composed_lower(text: str) -> str:
    """Composed characters in lower case; a sigma has the same form everywhere in a word."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def _library_split(pattern: str) -> Callable[[str], list[str]]:
    splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    return lambda text: [word for word, _ in splitter.pre_tokenize_str(text)]


class WordSplitter:
    """Finds the words of ``pattern`` in whole texts.

    ``normalizer`` is the library's, from a vocabulary file that asks for
    composed characters in lower case; None leaves texts as they are.
    """

    def __init__(self, pattern: str, normalizer=None):
        self.normalizer = normalizer
        self.by_library = _library_split(pattern)
        self.words = regex.compile(pattern.replace(r"[^\s", f"[^{WHITE}").replace(r"\S", f"[^{WHITE}]")
                                   .replace(r"\s", f"[{WHITE}]"))
        self.rare = re.compile(f"[{re.escape(''.join(sorted(self._disputed())))}\U00010000-\U0010ffff]")

    def _disputed(self) -> set[str]:
        """Characters of the basic plane that Python may treat differently."""
        found = {c for c in BASIC_PLANE if unicodedata.category(c) == "Cn"}
        for kind in (r"\p{L}", r"\p{N}"):
            found |= set("".join(_library_split(kind + "+")(BASIC_PLANE))) ^ set(regex.findall(kind, BASIC_PLANE))
        if self.normalizer:
            found |= {c for c in BASIC_PLANE if composed_lower(c) != self.normalizer.normalize_str(c)
                      and not c.isspace()}
        return found

    def split(self, text: str) -> list[str]:
        if not text.isascii() and self.rare.search(text):
            return self.by_library(self.normalizer.normalize_str(text) if self.normalizer else text)
        return self.words.findall(composed_lower(text) if self.normalizer else text)
