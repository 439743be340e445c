"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a vocabulary are compiled into a deterministic automaton over
tokens, whose table says which token may follow which.  It starts with one
state that allows every base symbol after every other.  Each merge
``left right -> joined`` then adds a gadget: after ``left`` the arc ``right``
is removed, and an arc ``joined`` appears wherever ``left`` was allowed,
leading to where ``right`` leads.  After all merges, exactly one path of the
automaton spells any given word, and its arcs are the tokens that merging step
by step would give.

Most tokens share their row or column of the table with others, so the table
holds each distinct row and column once, one bit a cell.

The split into words and the normal form come from the vocabulary file, as do
special tokens, which are recognised in the text before it is normalised.

Nulls count as empty texts, which have no tokens and decode to an empty text.
Texts are read whole, whatever their length.  Rows keep their order and
number; nothing depends on ids.  Added columns replace those of their name.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from tokenizers import Tokenizer

from tidemirror.llm.words import WordSplitter

VOCABULARY = "word_bpe_49k.json"


class TokenAutomaton:
    """Encodes one word at a time; ``end`` marks a word's last symbol."""

    def __init__(self, vocab: dict[str, int], merges: list, end: str = ""):
        self.ids, self.end = vocab, end
        self.labels = {i: t for t, i in vocab.items()}
        self._compile([merge.split(" ") if isinstance(merge, str) else merge for merge in merges])
        # Every beginning of a token, so that a scan stops where no token can follow; -1 where it is no token.
        self.beginnings = {t[:k]: -1 for t in vocab for k in range(1, len(t) + 1)} | vocab

    def _compile(self, merges: list) -> None:
        """Build the table by adding the gadget of each merge, in order.

        ``row[t]`` is the state after token ``t`` and ``column[t]`` its arc.
        Tokens share both until a merge tells them apart.
        """
        ids, size = self.ids, max(self.ids.values(), default=0) + 1
        row, column = [0] * size, [0] * size
        joined = {left + right for left, right in merges}
        if len(joined) < len(merges):
            raise ValueError("two merges make the same token")
        for token, i in ids.items():
            if self.end and token.endswith(self.end) and token not in joined:
                row[i] = 1  # nothing follows the end of a word
        in_row = Counter(row[i] for t, i in ids.items() if t not in joined)
        in_column = Counter({0: in_row.total()})
        rows, columns = 2, 1
        # A bit for each column and row.  Parts that no merge touches take no memory.
        bits = np.zeros((size + 1, size // 8 + 1), np.uint8, order="F")
        bits[0, 0] = 1
        for left, right in merges:
            a, b, token = ids[left], ids[right], ids[left + right]
            row[token] = row[b]
            in_row[row[b]] += 1
            if in_row[row[a]] > 1:  # a state of its own for the left token
                byte, bit = divmod(row[a], 8)
                copy = (bits[:columns, byte] >> bit & 1) << rows % 8
                bits[:columns, rows // 8] |= copy
                in_row[row[a]] -= 1
                row[a], in_row[rows], rows = rows, 1, rows + 1
            if in_column[column[b]] > 1:  # an arc of its own for the right token
                width = rows // 8 + 1
                bits[columns, :width] = bits[column[b], :width]
                in_column[column[b]] -= 1
                column[b], in_column[columns], columns = columns, 1, columns + 1
            bits[column[b], row[a] // 8] &= ~np.uint8(1 << row[a] % 8)
            column[token] = column[a]
            in_column[column[a]] += 1
        self.row, self.column = row, column
        self.table = [bits[c, :rows // 8 + 1].tobytes() for c in range(columns)]

    def encode(self, word: str) -> list[int]:
        """Follow the only path that spells ``word``.

        Long arcs are tried first.  A place in the word can be reached by one
        valid path only, so a place that led nowhere is not tried again.
        """
        row, column, table, beginnings, n = self.row, self.column, self.table, self.beginnings, len(word)
        tokens: list[int] = []
        before: list[tuple[list, int, int]] = []  # arcs not yet tried, place and state, for each token
        dead, start, state = set(), 0, 0
        while start < n:
            arcs, stop = [], start + 1
            while stop < n and (token := beginnings.get(word[start:stop])) is not None:
                if token >= 0:
                    arcs.append((stop, token))
                stop += 1
            if stop == n and (token := self.ids.get(word[start:] + self.end)) is not None:
                arcs.append((n, token))
            while True:
                if arcs:
                    stop, token = arcs.pop()
                    # Any token may come first.
                    if stop not in dead and (not start or table[column[token]][state >> 3] >> (state & 7) & 1):
                        break
                elif before:
                    dead.add(start)
                    arcs, start, state = before.pop()
                    tokens.pop()
                else:
                    raise ValueError(f"the vocabulary cannot spell {word[:40]!r}")
            before.append((arcs, start, state))
            tokens.append(token)
            start, state = stop, row[token]
        return tokens


def byte_symbols() -> dict[int, str]:
    """Printable stand-ins for bytes: visible Latin-1 characters stand for themselves, the rest follow from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class KnownWords(dict):
    """Results of ``work`` for recent words; forgets everything when it has grown large."""

    def __init__(self, work: Callable[[str], Any], most: int = 300_000, longest: int = 64):
        self.work, self.most, self.longest = work, most, longest

    def __missing__(self, word: str) -> Any:
        found = self.work(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = found
        return found


class WordCodec:
    """A tokenizer of whole texts, read from a vocabulary file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.automaton = TokenAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = self.automaton.labels | {i: t for t, i in self.special.items()}
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = WordSplitter(pattern, Tokenizer.from_file(path).normalizer).split
        self.symbols = byte_symbols()
        self.word_ids = KnownWords(self._word)
        self.word_texts = KnownWords(self._word_text)

    def _word(self, word: str) -> array:
        if word in self.special:
            return array("i", [self.special[word]])
        return array("i", self.automaton.encode("".join(map(self.symbols.__getitem__, word.encode("utf-8")))))

    def _word_text(self, word: str) -> tuple[str, str, int]:
        """The ids and the labels of a word as joined text, and their number."""
        ids = self._word(word)
        return " ".join(map(str, ids)), self.decode(ids), len(ids)

    def pieces(self, text: str) -> list[str]:
        """The words and special tokens of a text.  No word has the form of a special token."""
        if not (self.specials and "<" in text):
            return self.words(text)
        parts = self.specials.split(text)
        return [word for k, part in enumerate(parts) for word in ([part] if k % 2 else self.words(part))]

    def encode_into(self, text: str | None, ids: array) -> None:
        """Append the ids of a text."""
        for found in map(self.word_ids.__getitem__, self.pieces(text or "")):
            ids.extend(found)

    def encode(self, text: str | None) -> list[int]:
        ids = array("i")
        self.encode_into(text, ids)
        return ids.tolist()

    def decode(self, ids: list[int]) -> str:
        """Emit the labels of the arcs, separated by spaces as the file has no decoder; unknown ids are left out."""
        return " ".join(self.texts[i] for i in ids if i in self.texts)

    def summary(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens, the ids joined by spaces, and the decoded text."""
        pieces = list(map(self.word_texts.__getitem__, self.pieces(text or "")))
        return sum([p[2] for p in pieces]), " ".join([p[0] for p in pieces]), " ".join([p[1] for p in pieces])


@lru_cache(maxsize=2)
def codec(path: str) -> WordCodec:
    """The compiled automaton, once per Python process."""
    return WordCodec(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None,
                 out: str = "token_ids", batch_tokens: int = 1_000_000) -> DataFrame:
    """Add the token ids of each text as an array; ``out`` replaces a column of that name.

    Rows are handed on whenever ``batch_tokens`` ids have gathered, so that a
    worker holds few more than these and the ids of one text.
    """
    path = vocabulary or default_vocabulary()
    kept = [c for c in docs.columns if c != out]
    sent = docs.select(*kept, *([text_col] if text_col == out else []))
    texts = sent.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(path)
        for batch in batches:
            ids, ends, first = array("i"), [0], 0
            for row, text in enumerate(batch.column(texts), 1):
                tokenizer.encode_into(text.as_py(), ids)
                ends.append(len(ids))
                if len(ids) >= batch_tokens or row == len(batch):
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
                    columns = batch.slice(first, row - first).columns[:len(kept)]
                    yield pa.RecordBatch.from_arrays([*columns, lists], [*kept, out])
                    ids, ends, first = array("i"), [0], row

    schema = T.StructType([*sent.schema.fields[:len(kept)], T.StructField(out, T.ArrayType(T.IntegerType()))])
    return sent.mapInArrow(encode, schema)


def decode_tokens(tokens: DataFrame, ids_col: str = "token_ids", vocabulary: str | None = None,
                  out: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("string")
    def decode(ids):
        return ids.map(lambda x: codec(path).decode([] if x is None else list(x)))

    return tokens.withColumn(out, decode(tokens[ids_col]))


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  vocabulary: str | None = None) -> DataFrame:
    """Encode each text, decode it again, and keep digests of both.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256``.
    """
    path = vocabulary or default_vocabulary()
    fields = docs.select(docs[id_col], docs[text_col].alias("text_to_encode"))

    def digest_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(path)
        for batch in batches:
            counts, digests = [], ([], [])
            for text in batch.column(1):
                count, *texts = tokenizer.summary(text.as_py())
                counts.append(count)
                for digest, found in zip(digests, texts, strict=True):
                    digest.append(hashlib.sha256(found.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = fields.schema[0].dataType.simpleString()
    return fields.mapInArrow(digest_texts, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
