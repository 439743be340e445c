"""Token counts and alignments against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tidemirror.llm import align, bpe, counts

# Made up: odd scripts, strings of special tokens, long runs and empty texts.
ODD = [None, "", " ", "a", "中文 😀 é", "▁x", "<|endoftext|> a <s> </s>", "  two  spaces \n\n x", "\x00 ౜",
       "<0x41>", "é" * 500, "lll aaaa  \n\t x's'll", "ab" * 40_000]


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _characters():
    """A short text around every character of the planes in use."""
    for code in [*range(0xD800), *range(0xE000, 0x20000), *range(0xE0000, 0xE0200)]:
        yield f"a{chr(code)} b{chr(code)}1 {chr(code)}<|endoftext|>"


def test_every_character_is_encoded_as_by_the_library(spark):
    words, bytewise = (Tokenizer.from_file(_vocabulary(n)) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    codec, counter = bpe.codec(_vocabulary("word_bpe_49k.json")), counts.counter(_vocabulary("byte_bpe_50k.json"))
    texts = list(_characters())
    for start in range(0, len(texts), 10_000):
        part = texts[start:start + 10_000]
        for text, one, other in zip(part, words.encode_batch(part, add_special_tokens=False),
                                    bytewise.encode_batch(part, add_special_tokens=False), strict=True):
            assert codec.encode(text) == one.ids
            assert counter.count(text) == len(other.ids)


def test_token_counts(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i % 9, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    rows = [(r.doc_id, r.text) for r in docs.union(odd).collect()]
    reference = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in rows:
        n = len(reference.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), n, n > 100] += 1
    both = docs.union(odd).withColumn("n_tokens", F.lit("clash"))
    assert Counter(map(tuple, counts.count_tokens(both, limit=100).collect())) == expected
    assert counts.count_tokens(docs.limit(0)).count() == 0


def _groups(text, reference, pieces):
    """Both sequences cut at every common byte offset, by looking at each offset."""
    if not text:
        return []
    symbols = {s: b for b, s in bpe.byte_symbols().items()}
    a = reference.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    spelled = [(i, len(t)) for i, t in zip(a.ids, a.tokens, strict=True)]
    names = [pieces.id_to_piece(i) for i in b]
    raw = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
           for i, n in zip(b, names, strict=True)]
    if b"".join(raw) != (" " + text).encode() or bytes(symbols[s] for t in a.tokens for s in t) != b"".join(raw):
        return []
    other = [(i, len(r)) for i, r in zip(b, raw, strict=True)]
    groups, one, two, at, bt = [], [], [], 0, 0
    while spelled or other:
        if at <= bt:
            token, size = spelled.pop(0)
            one.append(token)
            at += size
        else:
            token, size = other.pop(0)
            two.append(token)
            bt += size
        if at == bt:
            groups.append((one, two))
            one, two = [], []
    return groups


def test_alignments_equal_a_scan_of_all_offsets(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text").limit(60)
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    docs = docs.union(odd)
    reference = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=_vocabulary("piece_bpe_32k.model"))
    found = {r.doc_id: _groups(r.text, reference, pieces) for r in docs.collect()}
    links = Counter((one[-1], two[-1]) for groups in found.values() for one, two in groups)
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    expected = set()
    for doc_id, groups in found.items():
        pairs = [(one[-1], two[-1]) for one, two in groups]
        text = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, two))}" for one, two in groups)
        expected.add((doc_id, sum(len(one) for one, _ in groups), sum(len(two) for _, two in groups), len(groups),
                      len(pairs), sum(links[p] == best[p[1]] for p in pairs), sum(links[p] for p in pairs),
                      hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    assert set(map(tuple, align.alignment_summary(docs.withColumn("pairs", F.lit(1))).collect())) == expected
    lists = {r.doc_id: r for r in align.align_texts(docs, batch_tokens=500).collect()}
    assert all(r.a_ids == [i for one, _ in found[d] for i in one] and r.b_sizes == [len(two) for _, two in found[d]]
               for d, r in lists.items())
    assert align.alignment_summary(docs.limit(0)).count() == 0
