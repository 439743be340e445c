"""Exact duplicates, near duplicates and repeated passages against plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from tidemirror.llm import exact, lines, near

SCHEMA = "doc_id long, text string, shard string, place int, content string"


def rows(spark, texts):
    """Documents whose extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts], SCHEMA)


def test_exact_groups_match_brute_force(spark):
    texts = [(i, "the same text" + " " * (i % 3)) for i in range(60)]
    texts += [(100, None), (101, ""), (102, " \n"), (103, "a b"), (104, "ab"), (105, "Ab"), (106, "x" * 200_000),
              (107, "x" * 200_000 + " "), (3, "the same text")]
    groups: dict[str, list] = {}
    for i, text in texts:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i))
    found = exact.duplicate_groups(rows(spark, texts)).collect()
    assert len(found) == len(texts)
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    assert sum(r.kept for r in found) == len(groups)
    kept = exact.drop_duplicates_by_content(rows(spark, texts))
    assert kept.columns == ["doc_id", "text", "shard", "place", "content"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def test_blanks_near_the_start_do_not_split_a_group(spark):
    texts = [(1, "Title\nand a body of some length"), (2, "Title" + "\n" * 60 + "and a body of some length"),
             (3, " " * 70 + "Title and a body of some length"), (4, "Title")]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.duplicate_groups(rows(spark, texts)).collect()}
    assert found == {1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (4, 1, True)}


def test_empty_tables(spark):
    nothing = rows(spark, [])
    for result in (exact.duplicate_groups(nothing), exact.drop_duplicates_by_content(nothing),
                   near.near_duplicates(nothing), near.keep_one_per_class(nothing), lines.repeated_passages(nothing)):
        assert result.count() == 0


def edited(words, changes, random_words):
    out = list(words)
    for _ in range(changes):
        out[random_words.randrange(len(out))] = f"new{random_words.randrange(10**6)}"
    return out


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(5)
    texts = [(1000, None), (1001, ""), (1002, "one two"), (1003, "One, two!"), (1004, "...")]
    for group in range(3):
        words = [f"w{pick.randrange(300)}" for _ in range(150)] + ["again"] * 12
        texts += [(group * 100 + k, " ".join(edited(words, k % 6, pick))) for k in range(40)]
    bags = {i: Counter(near.shingles(t).tolist()) for i, t in texts}
    parent = {i: i for i in bags}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(bags, 2):
        shared = sum((bags[a] & bags[b]).values())
        if shared and shared >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - shared):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    found = {r.doc_id: r.class_id for r in near.near_duplicates(rows(spark, texts)).collect()}
    assert found == {i: top(i) for i in bags}


def test_signatures_estimate_weighted_similarity():
    pick = random.Random(2)
    one = Counter({f"w{i}": pick.randrange(1, 9) for i in range(200)})
    two = Counter({w: max(0, n + pick.randrange(-2, 3)) for w, n in one.items()})
    wanted = sum((one & two).values()) / sum((one | two).values())
    hashes = near._WordHashes()
    bags = [near.np.sort(near.np.array([hashes[w] for w in c.elements()], dtype="uint64")) for c in (one, two)]
    signature = near.signatures(bags, registers=4096)
    assert abs((signature[0] == signature[1]).mean() - wanted) < 0.04


def test_repeated_passages_keep_the_first_occurrence(spark):
    passage = " ".join(f"Sentence number {k} has a few words more." for k in range(8))
    texts = [(1, f"Own start here. {passage} Own end."), (2, f"Another start. {passage}\nAll rights reserved."),
             (3, "All rights reserved."), (4, None), (5, ""), (6, f"intro\n{passage.upper()}")]
    docs = rows(spark, texts)
    spans = lines.repeated_passages(docs)
    found = {r.doc_id: r for r in spans.collect()}
    assert set(found) == {2, 6} and {r.first_id for r in found.values()} == {1}
    text = dict(texts)[2]
    assert text[found[2].start:found[2].start + found[2].length] == passage
    left = {r.doc_id: r.text for r in lines.without_passages(docs, spans).collect()}
    assert left[2] == "Another start. \nAll rights reserved." and left[1] == texts[0][1] and left[4] is None


def test_passages_repeated_within_one_document(spark):
    passage = " ".join(f"Sentence number {k} has a few words more." for k in range(8))
    texts = [(1, "Nothing in common."), (2, "\n".join(["Own start.", *[passage] * 50, "Own end."])), (3, passage)]
    docs = rows(spark, texts)
    spans = lines.repeated_passages(docs)
    assert {(r.doc_id, r.first_id) for r in spans.collect()} == {(2, 2), (3, 2)}
    left = {r.doc_id: r.text for r in lines.without_passages(docs, spans).collect()}
    assert left == {1: texts[0][1], 2: f"Own start.\n{passage}\n\nOwn end.", 3: ""}
