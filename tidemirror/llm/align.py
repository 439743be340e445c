"""Align the tokens of two tokenizers on the same texts.

Two vocabularies cut a text at different places.  Where a token of each ends
at the same byte, both sequences can be cut, and the tokens between two such
places form a group.  Groups are the connected components of overlapping
tokens.  They are found by pointer jumping: every token points to the token
that overlaps it and reaches farthest to the right, or to itself if none
reaches farther.  Replacing each pointer by its target's pointer doubles the
distance until every token points to the last token of its component.

The last tokens of a group end together and are linked.  Of two linked tokens
one ends with the bytes of the other, so a corpus of any size has fewer
different linked pairs than the vocabularies have bytes, and counts of pairs
are small enough to be sent to all workers.

A text that is null or empty, or that one of the tokenizers does not reproduce
byte for byte, has no tokens.  Texts are read whole.  Rows keep their number
and nothing depends on ids, which may repeat.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F, types as T
from tokenizers import Tokenizer

from tidemirror.llm.bpe import KnownWords, byte_symbols
from tidemirror.llm.counts import WORDS
from tidemirror.llm.words import WordSplitter
from tidemirror.session import new_run_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
IDS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
NOTHING = np.zeros(0, np.int32)


def component_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token of B and then of A, the B token that ends its component.

    Both sequences cover the same bytes without gaps; ``a_ends`` and
    ``b_ends`` are the places where their tokens end.
    """
    a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    n = len(b_ends)
    farthest_b = np.searchsorted(b_starts, a_ends) - 1
    farthest_a = np.searchsorted(a_starts, b_ends) - 1
    pointers = np.concatenate([np.where(a_ends[farthest_a] > b_ends, n + farthest_a, np.arange(n)), farthest_b])
    while True:
        farther = pointers[pointers]
        if np.array_equal(farther, pointers):
            return pointers
        pointers = farther


class TokenAligner:
    """Encodes texts with a byte-level (A) and a piece vocabulary (B) and groups their tokens."""

    def __init__(self, folder: str):
        path = os.path.join(folder, BYTE_VOCABULARY)
        self.model = Tokenizer.from_file(path).model
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        symbols = byte_symbols()
        values = {symbol: byte for byte, symbol in symbols.items()}
        self.symbols = symbols
        self.a_bytes = {i: bytes(map(values.__getitem__, token)) for token, i in vocab.items()}
        self.words = WordSplitter(WORDS)
        self.known = KnownWords(self._word)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        self.b_bytes = {i: self._piece_bytes(i) for i in range(self.pieces.get_piece_size())}
        self.a_lengths, self.b_lengths = (
            np.array([len(known.get(i, b"")) for i in range(max(known) + 1)]) for known in (self.a_bytes, self.b_bytes))

    def _word(self, word: str) -> array:
        spelled = "".join(map(self.symbols.__getitem__, word.encode("utf-8")))
        return array("i", [token.id for token in self.model.tokenize(spelled)])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode("utf-8")

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and the text; none if one does not reproduce it."""
        if not text:
            return NOTHING, NOTHING
        spaced = " " + text
        a = array("i")
        for found in map(self.known.__getitem__, self.words.split(spaced)):
            a.extend(found)
        b = self.pieces.encode(text, num_threads=1)
        wanted = spaced.encode("utf-8")
        if (b"".join(map(self.a_bytes.__getitem__, a)) != wanted
                or b"".join(map(self.b_bytes.__getitem__, b)) != wanted):
            return NOTHING, NOTHING
        return np.frombuffer(a, np.int32), np.array(b, np.int32)

    def align(self, text: str | None) -> tuple[np.ndarray, ...]:
        """Ids of A and B, and how many of each belong to each group, in order."""
        a, b = self.tokens(text)
        if not len(a):
            return NOTHING, NOTHING, NOTHING, NOTHING
        ends = component_ends(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))
        sizes = (np.bincount(part, minlength=len(b)) for part in (ends[len(b):], ends[:len(b)]))
        last = ends[:len(b)] == np.arange(len(b))
        return a, b, *(s[last].astype(np.int32) for s in sizes)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows)))


def align_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabularies: str | None = None,
                batch_tokens: int = 1_000_000) -> DataFrame:
    """One row per document: the id, the ids of both tokenizers, and the sizes of the groups.

    Group k holds the next ``a_sizes[k]`` of ``a_ids`` and the next
    ``b_sizes[k]`` of ``b_ids``.  ``vocabularies`` is the folder of both
    vocabulary files, by default ``TOKENIZER_DIR``.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    fields = docs.select(docs[id_col], docs[text_col].alias("text_to_align"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = TokenAligner(folder)  # for one task, so that idle workers hold no vocabularies
        for batch in batches:
            rows: list[tuple] = []
            held, first = 0, 0
            for row, text in enumerate(batch.column(1), 1):
                rows.append(both.align(text.as_py()))
                held += len(rows[-1][0])
                if held >= batch_tokens or row == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, row - first), *map(_lists, zip(*rows, strict=True))], [id_col, *IDS])
                    rows, held, first = [], 0, row

    ids = T.ArrayType(T.IntegerType())
    return fields.mapInArrow(align, T.StructType([fields.schema[0], *(T.StructField(c, ids) for c in IDS)]))


def linked_pairs(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """The id pairs that are linked, each as one number with the id of A in its upper half."""
    return a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32 | b[np.cumsum(b_sizes) - 1]


class GroupWriter:
    """Writes groups as text: ids joined by commas, a bar between A and B, a semicolon between groups."""

    def __init__(self):
        self.texts: list[str] = []

    def write(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
        top = 1 + int(max(a.max(initial=0), b.max(initial=0)))
        if 3 * top > len(self.texts):
            self.texts = [f"{i}{mark}" for i in range(2 * top) for mark in ",|;"]
        order = np.empty(len(a) + len(b), np.int64)
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        # A token comes after all groups before its own, and one of B also after its group's tokens of A.
        a_marked, b_marked = a.astype(np.int64) * 3, b.astype(np.int64) * 3
        a_marked[a_ends - 1] += 1
        b_marked[b_ends - 1] += 2
        order[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_marked
        order[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b_marked
        return "".join(map(self.texts.__getitem__, order.tolist()))[:-1]


def _aligned_documents(docs: DataFrame, id_col: str, text_col: str, folder: str) -> DataFrame:
    """Counts and digest of each document's groups, and its different linked pairs with their numbers."""
    fields = docs.select(docs[id_col], docs[text_col].alias("text_to_align"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, writer = TokenAligner(folder), GroupWriter()
        for batch in batches:
            counts, digests, pairs, times = [], [], [], []
            for text in batch.column(1):
                groups = both.align(text.as_py())
                found, number = np.unique(linked_pairs(*groups), return_counts=True)
                pairs.append(found)
                times.append(number.astype(np.int32))
                counts.append((len(groups[0]), len(groups[1]), len(groups[2])))
                digests.append(hashlib.sha256(writer.write(*groups).encode()).hexdigest() if len(found) else "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True)), pa.array(digests),
                 _lists(pairs), _lists(times)],
                [id_col, "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return fields.mapInArrow(describe, f"`{id_col}` {fields.schema[0].dataType.simpleString()}, n_a long, n_b long, "
                             "n_groups long, groups_sha256 string, pairs array<long>, times array<int>")


def alignment_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      vocabularies: str | None = None) -> DataFrame:
    """Align every document and weigh its links by how common they are in the corpus.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent of its B id),
    ``count_sum`` (the links' corpus counts added up) and ``groups_sha256``
    (digest of the groups as text, empty without tokens).

    Each document's linked pairs are written once to the shared checkpoint
    folder and read twice, as encoding costs more than reading.
    """
    stored = new_run_dir(docs.sparkSession, "alignments")
    _aligned_documents(docs, id_col, text_col, vocabularies or os.environ["TOKENIZER_DIR"]).write.parquet(stored)
    aligned = docs.sparkSession.read.parquet(stored)
    counts = (aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("links"))
              .orderBy("pairs").toPandas())
    best = counts["links"] == counts.groupby(counts["pairs"] & 0xFFFFFFFF)["links"].transform("max")
    shared = docs.sparkSession.sparkContext.broadcast(
        (counts["pairs"].to_numpy(), counts["links"].to_numpy(), best.to_numpy()))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def weigh(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, links, best = shared.value
        rows = []
        for found, number in zip(pairs, times, strict=True):
            at = np.searchsorted(known, found)
            rows.append((number.sum(), number[best[at]].sum(), number @ links[at]))
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"])

    return aligned.select(id_col, "n_a", "n_b", "n_groups", weigh("pairs", "times").alias("weights"), "groups_sha256").select(
        id_col, "n_a", "n_b", "n_groups", "weights.*", "groups_sha256")
