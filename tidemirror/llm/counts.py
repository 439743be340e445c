"""Count the tokens of texts without producing any token.

A word begins as one symbol per byte.  The adjacent pair of lowest rank is
merged again and again: pairs wait in a heap, and the symbols form a linked
list, so a word of n bytes takes O(n log n) steps however long it is.  Every
merge leaves one symbol less, so the count is the number of bytes less the
number of merges.

Nulls count as empty texts, which have no tokens.  Special tokens of the
vocabulary count as one token where their strings occur in a text.  Texts are
read whole.  Rows keep their number; nothing depends on ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemirror.llm.bpe import KnownWords, byte_symbols
from tidemirror.llm.words import WordSplitter

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies cut texts into words; every character belongs to one.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PairMerger:
    """Merges the bytes of words by the ranks of a vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.ranks = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.bytes = [vocab[symbol] for _, symbol in sorted(byte_symbols().items())]

    def count(self, word: str) -> int:
        """Number of symbols that are left of a word."""
        ranks = self.ranks
        symbols = [self.bytes[b] for b in word.encode("utf-8")]
        n = len(symbols)
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*ranks[pair], k, pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            _, joined, k, (left, right) = heappop(heap)
            other = following[k]
            # A pair is out of date once either symbol has been merged.
            if symbols[k] != left or other == n or symbols[other] != right:
                continue
            symbols[k], symbols[other] = joined, -1
            merges += 1
            after = following[k] = following[other]
            if after < n:
                preceding[after] = k
                if (pair := (joined, symbols[after])) in ranks:
                    heappush(heap, (*ranks[pair], k, pair))
            before = preceding[k]
            if before >= 0 and (pair := (symbols[before], joined)) in ranks:
                heappush(heap, (*ranks[pair], before, pair))
        return n - merges


class TokenCounter:
    """Counts the tokens of whole texts by a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.merger = PairMerger(spec["model"]["vocab"], spec["model"]["merges"])
        self.known = KnownWords(self.merger.count)
        self.splitter = WordSplitter(WORDS)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def count(self, text: str | None) -> int:
        parts = self.special.split(text or "") if self.special else [text or ""]
        return len(parts) - 1 + sum([sum(map(self.known.__getitem__, self.splitter.split(part))) for part in parts])


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """The vocabulary's ranks, once per Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024,
                 vocabulary: str | None = None) -> DataFrame:
    """One row per document: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the path of a byte-level vocabulary file; without it the
    one in the folder ``TOKENIZER_DIR`` is used.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    fields = docs.select(docs[id_col], docs[text_col].alias("text_to_count"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(path)
        for batch in batches:
            texts = batch.column(1)
            counts = [tokens.count(text.as_py()) for text in texts]
            sizes = pc.fill_null(pc.binary_length(texts), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes.cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([c > limit for c in counts], pa.bool_())],
                [id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = fields.schema[0].dataType.simpleString()
    return fields.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
