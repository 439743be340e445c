"""Repair the structure of conversations at the least cost.

A conversation should hold an optional system message and then pairs of a
user's and an assistant's message.  Messages can be kept (free), given the
other role (3), deleted (4) or inserted empty (3).  Blank messages and
repetitions of an earlier one must go.  A message that ends without a full
stop, question or exclamation mark costs 3 unless it is deleted.

The cheapest edits are found by dynamic programming over the messages, with
one best list of edits for each role that the repaired part can end with.
Lists share their beginnings: each is a chain of linked nodes.  Of two lists
of equal cost the one that comes first in the alphabet is kept.  Where they
part is found by jumping to ancestors at growing distances and comparing
hashes of all edits up to there; equal hashes are verified edit by edit.
From time to time the beginning that all lists share is written out and its
nodes are let go.

Messages are taken by turn, null turns first; those of one turn by role and
then by a digest of role and text.  Null roles and texts count as empty.  A
role is known by its first letter; rows with another role can't be kept as
they are.  A null id is a conversation of its own.

One task handles a conversation, as its edits are one value and its digest
must be computed in order.  Messages pass as a sorted stream.  The search for
edits holds a few bytes a message and no texts; a second pass applies them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK = " \t\n\x0b\x0c\r"
# What the repaired part ends with, and what may follow: a state and the role that leads there.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
LEGAL_PAIRS = ("su", "ua", "au")
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """A list of edits as a linked node that shares its beginning with other lists.

    ``jump`` is an ancestor at a distance that depends on the depth alone, so
    that ancestors of any depth are reached in a logarithmic number of steps.
    """

    __slots__ = ("edit", "parent", "jump", "depth", "hash")

    def __init__(self, edit: str = "", parent: Edits | None = None):
        self.edit, self.parent = edit, parent
        if parent is None:
            self.jump, self.depth, self.hash = self, 0, 0
        else:
            self.depth = parent.depth + 1
            self.hash = (parent.hash * HASH_BASE + ord(edit)) % HASH_PRIME
            far = parent.jump
            even = parent.depth - far.depth == far.depth - far.jump.depth
            self.jump = far.jump if even else parent

    def ancestor(self, depth: int) -> Edits:
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.parent
        return node

    def before(self, other: Edits) -> bool:
        """Whether these edits come before the others in the alphabet."""
        depth = min(self.depth, other.depth)
        a, b = self.ancestor(depth), other.ancestor(depth)
        if same(a, b):
            return self.depth < other.depth
        while not same(a.parent, b.parent):
            a, b = (a.parent, b.parent) if same(a.jump, b.jump) else (a.jump, b.jump)
        return a.edit < b.edit


def same(a: Edits, b: Edits) -> bool:
    """Whether two lists of one length are equal."""
    if a.hash != b.hash:
        return False
    while a is not b:  # equal hashes may be a coincidence
        if a.edit != b.edit:
            return False
        a, b = a.parent, b.parent
    return True


class Audit:
    """Finds the cheapest edits of one conversation, message by message."""

    def __init__(self, settle_after: int = 4096):
        self.best: dict[int, tuple[int, Edits]] = {EMPTY: (0, Edits())}
        self.settled: list[str] = []
        self.settle_after, self.waiting = settle_after, 0

    def add(self, initial: str, broken: bool, truncated: bool) -> None:
        """Take the next message; ``broken`` ones must be deleted."""
        self._insert()
        found: dict[int, tuple[int, Edits]] = {}
        for state, (cost, edits) in self.best.items():
            self._offer(found, state, cost + DELETE_COST, edits, DELETE)
            if broken:
                continue
            after, role = NEXT[state]
            extra = cost + TRUNCATED_COST * truncated
            if initial == role[0]:
                self._offer(found, after, extra, edits, KEEP)
            else:
                self._offer(found, after, extra + REROLE_COST, edits, REROLE)
            if initial == "s" and state == EMPTY:
                self._offer(found, SYSTEM, extra, edits, KEEP)
        self.best = found
        self.waiting += 1
        if self.waiting >= self.settle_after:
            self._settle()

    def finish(self) -> tuple[int, str]:
        """The least cost and its edits, one letter each."""
        self._insert()
        (cost, edits), (none_cost, none) = self.best[ASSISTANT], self.best[EMPTY]
        if none_cost < cost or none_cost == cost and none.before(edits):
            cost, edits = none_cost, none
        return cost, "".join(self.settled) + _letters(edits)

    def _insert(self) -> None:
        """Insert empty messages wherever that is the best way to end with a role."""
        for state in (EMPTY, SYSTEM, ASSISTANT, USER, ASSISTANT):
            if state in self.best:
                cost, edits = self.best[state]
                self._offer(self.best, NEXT[state][0], cost + INSERT_COST, edits, INSERT)

    def _offer(self, found: dict, state: int, cost: int, edits: Edits, edit: str) -> None:
        held = found.get(state)
        if held is None or cost < held[0]:
            found[state] = cost, Edits(edit, edits)
        elif cost == held[0]:
            new = Edits(edit, edits)
            if new.before(held[1]):
                found[state] = cost, new

    def _settle(self) -> None:
        """Write out the edits that all lists share, and keep only the nodes after them."""
        self.waiting = 0
        lists = [edits for _, edits in self.best.values()]
        depth = min(edits.depth for edits in lists)
        low, high = 0, depth
        while low < high:
            middle = (low + high + 1) // 2
            if len({id(edits.ancestor(middle)) for edits in lists}) == 1:
                low = middle
            else:
                high = middle - 1
        if not low:
            return
        self.settled.append(_letters(lists[0].ancestor(low)))
        copies = {id(lists[0].ancestor(low)): Edits()}

        def copy(node: Edits) -> Edits:
            chain = []
            while id(node) not in copies:
                chain.append(node)
                node = node.parent
            for old in reversed(chain):
                copies[id(old)] = Edits(old.edit, copies[id(old.parent)])
            return copies[id(chain[0])] if chain else copies[id(node)]

        self.best = {state: (cost, copy(edits)) for state, (cost, edits) in self.best.items()}


def _letters(edits: Edits) -> str:
    found = []
    while edits.parent is not None:
        found.append(edits.edit)
        edits = edits.parent
    return "".join(reversed(found))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Conversation:
    """Counts the faults of one conversation while its messages pass."""

    def __init__(self):
        self.audit, self.rows = Audit(), 0
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first = self.last = self.before = None
        self.turns = 0

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        self.rows += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in LEGAL_PAIRS:
            self.counts["illegal"] += 1
        self.before = initial
        self.audit.add(initial, fault in ("blank", "duplicate"), fault == "truncated")

    def result(self) -> tuple:
        if self.turns:
            self.counts["gaps"] = self.last - self.first + 1 - self.turns
        self.counts["cost"], edits = self.audit.finish() if self.rows else (0, "")
        return *self.counts.values(), edits


def _messages(rows: DataFrame, id_col: str) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return rows.select(rows[id_col].alias("conversation"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                       text.alias("text"), F.md5(F.concat(role, F.lit("\n"), text)).alias("digest"))


def audit_conversations(rows: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and their cost.

    ``rows`` has ``turn``, ``role`` and ``text``.  Conversations in ``ids``
    that have no rows get zeros and no edits.  ``gaps`` counts missing turns,
    ``illegal`` neighbours whose roles don't follow each other; of ``blank``,
    ``duplicate`` and ``truncated`` the first counts for each message.
    ``audit`` has one letter for each edit: keep, rerole, delete or insert.
    """
    visible = F.rtrim("text", F.lit(BLANK))
    # Texts stay behind before anything is moved.
    messages = (_messages(rows, id_col)
                .select("conversation", "turn", "role", "digest", (visible == "").alias("blank"),
                        (~F.right(visible, F.lit(1)).isin(".", "?", "!")).alias("truncated")))
    if ids is not None:
        messages = messages.unionByName(ids.select(ids[id_col].alias("conversation")).distinct(), allowMissingColumns=True)
    copy = F.row_number().over(Window.partitionBy("conversation", "digest").orderBy("turn"))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("truncated"), "truncated")
    messages = (messages.repartition("conversation").withColumn("copy", copy)
                .sortWithinPartitions("conversation", "turn", "role", "digest", "copy")
                .select("conversation", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))
    kinds = [messages.schema[0], *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("audit", T.StringType())]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, current = None, None
        for batch in batches:
            done = []
            for conversation, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conversation != name:
                    if current is not None:
                        done.append((name, *current.result()))
                    name, current = conversation, _Conversation()
                if initial is not None:
                    current.add(turn, initial, fault)
            yield _batch(done, kinds)
        if current is not None:
            yield _batch([(name, *current.result())], kinds)

    return messages.mapInArrow(audit, T.StructType(kinds)).withColumnRenamed("conversation", id_col)


def _batch(rows: list[tuple], fields: list[T.StructField]) -> pa.RecordBatch:
    schema = to_arrow_schema(T.StructType(fields))
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


class _Repair:
    """Applies the edits of one conversation to its messages as they pass."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, EMPTY

    def _step(self) -> str:
        self.state, role = NEXT[self.state]
        self.at += 1
        return role

    def inserted(self) -> Iterator[tuple[str, str]]:
        """The empty messages to be inserted here, as roles and texts."""
        while self.edits[self.at:self.at + 1] == INSERT:
            yield self._step(), ""

    def apply(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """What becomes of the next message."""
        yield from self.inserted()
        edit = self.edits[self.at]
        if edit == DELETE:
            self.at += 1
        elif edit == KEEP and self.state == EMPTY and role[0] == "s":
            self.state = SYSTEM
            self.at += 1
            yield role, text
        else:
            new_role = self._step()
            yield (role if edit == KEEP else new_role), text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[dict | None, list[tuple[str, str]]]]]:
    """For each row of a batch the audit that begins there, if any, and the repaired messages up to there."""
    repair = _Repair("")
    for batch in batches:
        found = []
        for audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("found", "role", "text")), strict=True):
            if audit is None:
                found.append((None, list(repair.apply(role, text))))
            else:
                found.append((audit, list(repair.inserted())))
                repair = _Repair(audit["audit"])
        yield found
    yield [({}, list(repair.inserted()))]


def _with_audits(rows: DataFrame, audits: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's audit followed by its messages, in order, in one partition."""
    found = audits.select(audits[id_col].alias("conversation"), F.struct(*audits.columns).alias("found"))
    return (_messages(rows, id_col).unionByName(found, allowMissingColumns=True).repartition("conversation")
            .sortWithinPartitions("conversation", F.col("found").isNull(), "turn", "role", "digest")
            .select("found", "role", "text"))


def repair_conversations(rows: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired messages: the id, ``turn`` from 0, ``role`` and ``text``."""
    fields = [audits.schema[id_col], T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()),
              T.StructField("text", T.StringType())]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, turn = None, 0
        for found in _repaired(batches):
            done = []
            for audit, messages in found:
                for role, text in messages:
                    done.append((name, turn, role, text))
                    turn += 1
                if audit:
                    name, turn = audit[id_col], 0
            yield _batch(done, fields)

    return _with_audits(rows, audits, id_col).mapInArrow(repair, T.StructType(fields))


def repaired_digests(rows: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The audits with ``repaired_sha256``, the digest of the repaired conversation.

    It covers ``role:text`` of each message, joined by line feeds.
    """
    fields = [*audits.schema.fields, T.StructField("repaired_sha256", T.StringType())]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, text_hash, joint = None, hashlib.sha256(), ""
        for found in _repaired(batches):
            done = []
            for audit, messages in found:
                for role, text in messages:
                    text_hash.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
                if audit is not None:
                    if current:
                        done.append((*current.values(), text_hash.hexdigest()))
                    current, text_hash, joint = audit, hashlib.sha256(), ""
            yield _batch(done, fields)

    return _with_audits(rows, audits, id_col).mapInArrow(digest, T.StructType(fields))
