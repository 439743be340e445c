"""Audits of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re

from tidemirror.llm.conversations import Audit, audit_conversations, repair_conversations, repaired_digests


def cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Try every list of edits with at most two insertions in a row; the cheapest, then first in the alphabet."""
    tried = {("", ""): 0}  # roles so far, edits -> cost

    def insert():
        for _ in range(2):
            for (roles, edits), cost in list(tried.items()):
                if not edits.endswith("II"):
                    for role in "ua":
                        key = roles + role, edits + "I"
                        tried[key] = min(tried.get(key, cost + 3), cost + 3)

    for initial, broken, truncated in rows:
        insert()
        before, tried = tried, {}
        for (roles, edits), cost in before.items():
            offers = [(roles, "D", 4)]
            if not broken:
                offers += [(roles + initial, "K", 3 * truncated), (roles + "u", "R", 3 + 3 * truncated),
                           (roles + "a", "R", 3 + 3 * truncated)]
            for after, edit, price in offers:
                if re.fullmatch("(s?(ua)*u?)?", after):
                    key = after, edits + edit
                    tried[key] = min(tried.get(key, cost + price), cost + price)
    insert()
    return min((cost, edits) for (roles, edits), cost in tried.items() if re.fullmatch("(s?(ua)+)?", roles))


def test_audits_are_the_cheapest_and_first():
    pick = random.Random(2)
    for _ in range(400):
        rows = [(pick.choice("suuaax"), pick.random() < 0.2, pick.random() < 0.3) for _ in range(pick.randrange(1, 5))]
        audit = Audit(settle_after=pick.choice([1, 2, 4096]))
        for row in rows:
            audit.add(*row)
        assert audit.finish() == cheapest(rows), rows


def test_long_conversations_settle():
    pick = random.Random(3)
    rows = [(pick.choice("uuas"), pick.random() < 0.1, pick.random() < 0.1) for _ in range(5000)]
    results = set()
    for settle_after in (7, 1000, 10_000):
        audit = Audit(settle_after)
        for row in rows:
            audit.add(*row)
        results.add(audit.finish())
    assert len(results) == 1


def test_faults_and_repairs(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "user", "It is so"),
            (3, None, "assistant", "Late."), (3, 5, None, " \n"), (3, 5, "tool", "Done!  "), (3, 5, "tool", "Done!  "),
            (None, 1, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    audits = audit_conversations(table, ids)
    found = {r.conv_id: tuple(r)[1:] for r in repaired_digests(table, audits).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi?", "assistant:Hello.")),
        2: (2, 0, 1, 1, 2, 10, "KDR", digest("user:Why?", "assistant:It is so")),
        3: found[3],
        None: (0, 1, 0, 0, 0, 4, "D", digest()),
        9: (0, 0, 0, 0, 0, 0, "", digest())}
    assert found[3][:5] == (0, 1, 1, 0, 3) and found[3][5:7] == cheapest(
        [("a", False, False), ("", True, False), ("t", False, False), ("t", True, False)])
    repaired = [tuple(r) for r in repair_conversations(table, audits).where("conv_id = 2").orderBy("turn").collect()]
    assert repaired == [(2, 0, "user", "Why?"), (2, 1, "assistant", "It is so")]
    empty = table.limit(0)
    assert audit_conversations(empty).count() == 0
