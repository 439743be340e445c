"""The folding rules of the mirror on small hand-built logs."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import LEDGER, MEMBER, ORDER, member, msg, records
from tidemirror.functions.order import record_order
from tidemirror.operators.envelope import parse_messages, with_payload
from tidemirror.operators.state import apply_changes, latest_state
from tidemirror.plans import common as c
from tidemirror.spec import TableSpec

SAMPLE_SPEC = TableSpec("test.people", "test", "people", "test.people", ("id",),
                        (("id", "INT"), ("name", "STRING"), ("create_date", "STRING"), ("modify_date", "STRING")),
                        (("id", "ID"), ("name", "NAME"), ("create_date", "CREATE_DATE"), ("modify_date", "MODIFY_DATE")),
                        10)


def current(spark, items, spec=MEMBER):
    ch = c.changes(records(spark, items), spec)
    rows = latest_state(ch, list(spec.key_columns), spec.value_columns).collect()
    return {tuple(r[k] for k in spec.key_columns) if len(spec.key_columns) > 1 else r[spec.key_columns[0]]:
            tuple(r[v] for v in spec.value_columns) for r in rows}


def test_sample_messages_give_five_rows(spark):
    """Six inserts, three updates and a delete, with blank lines between (line numbers as offsets)."""
    c0, c1 = "2019-11-06 14:00:00", "2019-11-06 15:00:00"
    lines = []
    for i, n in enumerate(["a1", "b2", "c3", "d4", "e5", "f6"], start=1):
        lines.append(msg("INSERT", "people", member(i, n, c0, c0), database="test"))
    lines.append("")
    for i, n in [(4, "4d"), (5, "5e"), (6, "6f")]:
        lines.append(msg("UPDATE", "people", member(i, n, c1, c0), database="test"))
    lines.append("")
    lines.append(msg("DELETE", "people", member(6, "6f", c1, c0), database="test"))
    got = current(spark, [(p, n) for n, p in enumerate(lines, start=1)], SAMPLE_SPEC)
    assert got == {1: ("a1", c0, c0), 2: ("b2", c0, c0), 3: ("c3", c0, c0), 4: ("4d", c0, c1), 5: ("5e", c0, c1)}


def test_envelope_reject_reasons(spark):
    # Made-up payloads for the test: blanks, junk bytes, truncated JSON and bad envelopes.
    items = [
        (None, 1), ("   \n", 2), ("", 3),
        ("\x00\x01 junk", 4), ('{"type":"INSERT","database":"shop","table":"member","data":[{"id":1', 5),
        (msg("INSERT", "member", member(1, "x")) + " trailing", 6),
        (json.dumps({"type": "INSERT", "database": "shop", "table": "member", "data": {"id": 1}}), 7),
        (json.dumps({"type": "INSERT", "database": "shop", "table": "member", "data": [1]}), 8),
        (json.dumps({"database": "shop", "table": "member", "data": [member(1, "x")]}), 9),
        (json.dumps({"type": None, "database": "shop", "table": "member", "data": [member(1, "x")]}), 10),
        (json.dumps({"type": "TRUNCATE", "database": "shop", "table": "member", "data": [member(1, "x")]}), 11),
        (json.dumps({"type": "insert", "database": "shop", "table": "member", "data": [member(1, "x")]}), 12),
        (json.dumps({"type": "ALTER", "database": "shop", "table": "member", "data": None, "isDdl": True}), 13),
        (json.dumps({"type": "UPDATE", "database": "shop", "table": "member", "data": []}), 14),
        (json.dumps({"type": "UPDATE", "database": "shop", "table": "member"}), 15),
        ("  " + msg("UPDATE", "member", member(1, "x"), es=1, extra={"a": 1}) + "\r\n", 16),
    ]
    got = {r["offset"]: (r["reject_reason"], r["n_rows"]) for r in c.messages(records(spark, items)).collect()}
    assert set(got) == set(range(4, 17))
    assert got[4] == ("malformed", None) and got[5] == ("malformed", None) and got[6][0] == "malformed"
    assert got[7] == ("malformed", None) and got[8] == ("malformed", 1)
    assert got[9][0] == got[10][0] == "missing_field"
    assert got[11][0] == got[12][0] == got[13][0] == "unknown_type"
    assert got[14] == ("no_data", 0) and got[15] == ("no_data", None)
    assert got[16] == (None, 1)


def test_typed_member_conversions(spark):
    # Made-up row images for the test, with keys and values that don't convert.
    items = [
        (msg("INSERT", "member", {"id": "7", "name": " Anné ", "create_date": None}), 1),
        (msg("INSERT", "member", {"id": 8, "name": 12, "extra": True, "modify_date": "m"}), 2),
        (msg("INSERT", "member", {"name": "no id"}), 3),
        (msg("INSERT", "member", {"id": None, "name": "null id"}), 4),
        (msg("INSERT", "member", {"id": "x"}), 5),
        (msg("INSERT", "member", {"id": 2147483648}), 6),
        (msg("INSERT", "member", {"id": " 9 ", "name": {"nested": 1}}), 7),
        (msg("INSERT", "member", {"id": 1.5}), 8),
        ('{"type":"INSERT","database":"shop","table":"member","data":[{"id":10,"name":"W\\u00f6rld \\u738b"}]}', 9),
    ]
    rows = {r["offset"]: r for r in c.typed(records(spark, items), MEMBER).collect()}
    assert (rows[1]["id"], rows[1]["name"], rows[1]["create_date"], rows[1]["reject_reason"]) == (7, " Anné ", None, None)
    assert (rows[2]["id"], rows[2]["name"], rows[2]["modify_date"]) == (8, "12", "m")
    for off in (3, 4, 5, 6, 8):
        assert rows[off]["reject_reason"] == "bad_key" and rows[off]["id"] is None
    assert rows[7]["reject_reason"] == "bad_value" and rows[7]["id"] is None
    assert rows[9]["name"] == "Wörld 王"


def test_exact_decimals_and_bad_values(spark):
    # Made-up order images for the test.
    big = "12345678901234567890.123456789"
    items = [
        ('{"type":"INSERT","database":"shop","table":"order_head","data":[{"id":1,"amount":' + big + '}]}', 1),
        (msg("INSERT", "order_head", {"id": 2, "amount": big}), 2),
        (msg("INSERT", "order_head", {"id": 3, "amount": "  12.50 "}), 3),
        (msg("INSERT", "order_head", {"id": 4, "amount": "n/a"}), 4),
        (msg("INSERT", "order_head", {"id": 5, "amount": "1,250.00"}), 5),
        (msg("INSERT", "order_head", {"id": 6, "member_id": "abc"}), 6),
        (msg("INSERT", "order_head", {"id": 7, "amount": "1.1234567891"}), 7),
        (msg("INSERT", "order_head", {"id": "9223372036854775807", "note": "x" * 20000}), 8),
    ]
    rows = {r["offset"]: r for r in c.typed(records(spark, items), ORDER).collect()}
    assert rows[1]["amount"] == Decimal(big) and rows[2]["amount"] == Decimal(big)
    assert rows[3]["amount"] == Decimal("12.5")
    assert [rows[o]["reject_reason"] for o in (4, 5, 6, 7)] == ["bad_value"] * 4
    assert rows[8]["id"] == 9223372036854775807 and len(rows[8]["note"]) == 20000


def test_order_rules(spark):
    m = lambda t, i, n, mod="2026-03-02 00:00:00": msg(t, "member", member(i, n, mod))
    same = "2026-03-02 10:00:00"
    items = [
        (m("INSERT", 1, "one"), 1),
        (m("UPDATE", 1, "one-b", same), 2), (m("DELETE", 1, "one-b", same), 3),       # update then delete, same time
        (m("DELETE", 2, "two"), 4), (m("INSERT", 2, "two-new"), 5),                  # delete then insert
        (m("UPDATE", 3, "three"), 6),                                                # update of an unknown key
        (m("DELETE", 4, "four"), 7),                                                 # delete of an unknown key
        (msg("INSERT", "member", member(5, "first"), member(5, "second")), 8),       # one key twice in a message
        (m("UPDATE", 1, "old replay"), 2),                                           # copy of an older record
        (msg("UPDATE", "member", {"id": 6, "name": None}), 9),                       # nulls replace values
        (msg("INSERT", "order_head", {"id": 1, "status": "NEW"}), 10),               # same id, another table
    ]
    got = current(spark, items)
    assert got == {2: ("two-new", "2026-03-01 00:00:00", "2026-03-02 00:00:00"),
                   3: ("three", "2026-03-01 00:00:00", "2026-03-02 00:00:00"),
                   5: ("second", "2026-03-01 00:00:00", "2026-03-02 00:00:00"),
                   6: (None, None, None)}
    assert set(current(spark, items, ORDER)) == {1}


def test_ties_across_partitions_go_to_greater_partition_then_topic(spark):
    m = lambda n: msg("UPDATE", "member", member(1, n))
    items = [(m("p0"), 5, "ods.shop", 0), (m("p2"), 5, "ods.shop", 2), (m("p1"), 5, "ods.shop", 1)]
    assert current(spark, items)[1][0] == "p2"
    items = [(m("a"), 5, "a.topic", 1), (m("b"), 5, "b.topic", 1)]
    assert current(spark, items)[1][0] == "b"


def test_ledger_two_column_key(spark):
    line = lambda l, n, **kw: {"ledger_id": l, "line_no": n, "account": "a", "amount": "1.00", **kw}
    items = [
        (msg("INSERT", "ledger_line", line(1, 3), line(2, 3), line(1, 4), database="billing"), 1, "ods.billing"),
        (msg("DELETE", "ledger_line", line(1, 4), database="billing"), 2, "ods.billing"),
        (msg("UPDATE", "ledger_line", line(9, 9, currency="EUR"), database="billing"), 3, "ods.billing"),
        (msg("DELETE", "ledger_line", line(7, 7), database="billing"), 4, "ods.billing"),
        (msg("UPDATE", "ledger_line", {"ledger_id": 1, "amount": 5}, database="billing"), 5, "ods.billing"),
    ]
    assert set(current(spark, items, LEDGER)) == {(1, 3), (2, 3), (9, 9)}


def test_fold_is_order_duplicate_and_split_invariant(spark):
    """The result equals a plain dictionary fold, whatever the row order, copies or batching."""
    import random
    rnd = random.Random(7)
    items, fold = [], {}
    for off in range(1, 120):
        i = rnd.choice([10, 10, 10, 11, 12, 13, 14])          # a hot key and a few others
        typ = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        name = f"n{off}"
        items.append((msg(typ, "member", member(i, name)), off, "ods.shop", i % 3))
    ordered = sorted(items, key=lambda t: (t[1], t[3]))
    for payload, off, _, _ in ordered:
        d = json.loads(payload)
        row = d["data"][0]
        if d["type"] == "DELETE":
            fold.pop(row["id"], None)
        else:
            fold[row["id"]] = (row["name"], row["create_date"], row["modify_date"])
    shuffled = items + rnd.sample(items, 30)
    rnd.shuffle(shuffled)
    assert current(spark, shuffled) == fold
    # Split into three batches, each reduced per key, then folded again.
    batches = [shuffled[i::3] for i in range(3)]
    parts = []
    for b in batches:
        ch = c.changes(records(spark, b), MEMBER)
        from tidemirror.operators.state import newest_per_key
        parts.append(newest_per_key(ch, ["id"], MEMBER.value_columns))
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rows = latest_state(merged, ["id"], MEMBER.value_columns).collect()
    assert {r["id"]: (r["name"], r["create_date"], r["modify_date"]) for r in rows} == fold


def test_apply_changes_to_base(spark):
    base = spark.createDataFrame([(1, "b1", "c", "m"), (2, "b2", "c", "m"), (3, None, "c", None)],
                                 "id int, name string, create_date string, modify_date string")
    items = [(msg("UPDATE", "member", member(1, "new1")), 1), (msg("DELETE", "member", member(2, "x")), 2),
             (msg("INSERT", "member", member(4, "new4")), 3), (msg("DELETE", "member", member(4, "new4")), 4)]
    ch = c.changes(records(spark, items), MEMBER)
    full = {r["id"]: r["name"] for r in apply_changes(base, ch, ["id"], MEMBER.value_columns).collect()}
    assert full == {1: "new1", 3: None}
    ups = {r["id"]: r["name"] for r in apply_changes(base, ch, ["id"], MEMBER.value_columns, deletes=False).collect()}
    assert ups == {1: "new1", 2: "b2", 3: None, 4: "new4"}
    dels = {r["id"]: r["name"] for r in apply_changes(base, ch, ["id"], MEMBER.value_columns, upserts=False).collect()}
    assert dels == {1: "b1", 3: None}


def test_order_struct_sorts_archive_before_records(spark):
    df = spark.createDataFrame([(0, "f2", 1, None, 0), (0, "f1", 9, None, 3), (1, None, None, 0, 0)],
                               "src int, f string, l long, o long, p int")
    o = record_order(src=F.col("src"), file_name="f", line_no="l", offset="o", pos="p", partition=None, topic=None)
    top = df.select(F.max(o).alias("m")).collect()[0]["m"]
    assert top["src"] == 1
    low = df.filter("src = 0").select(F.max(o).alias("m")).collect()[0]["m"]
    assert (low["file_name"], low["line_no"]) == ("f2", 1)


def test_number_and_text_ids_are_the_same_key(spark):
    items = [(msg("INSERT", "member", {"id": 1, "name": "as number"}), 1),
             (msg("UPDATE", "member", {"id": "1", "name": "as text"}), 2),
             (msg("UPDATE", "member", {"id": " 2 ", "name": "padded"}), 3),
             (msg("DELETE", "member", {"id": 2}), 4)]
    assert current(spark, items) == {1: ("as text", None, None)}


def test_payloads_with_more_than_one_object_are_malformed(spark):
    one = msg("INSERT", "member", member(1, "a"))
    payloads = [one, f" {one}\n", f"{one}{one}", f"{one} junk }}", f"{one}] {{}}", f"{one},{one}", "[1]", "{}"]
    rows = parse_messages(with_payload(records(spark, [(p, i) for i, p in enumerate(payloads)]))).collect()
    found = {r.offset: (r.reject_reason, r.type, r.database, r.table) for r in rows}
    assert found[0] == found[1] == (None, "INSERT", "shop", "member")
    assert all(found[i] == ("malformed", None, None, None) for i in range(2, 7))
    assert found[7][0] == "missing_field"


def test_amounts_are_exact_or_rejected(spark):
    cases = {"12345678901234567890.123456789": "12345678901234567890.123456789", "-0.5": "-0.5", "7": "7",
             "1.2345678901234567891e19": None, "1.0000000001": None}
    payloads = []
    for amount in cases:
        for written in (amount, f'"{amount}"'):
            payloads.append('{"type":"INSERT","database":"shop","table":"order_head","data":[{"id":1,"amount":%s}]}'
                            % written)
    rows = c.typed(records(spark, [(p, i) for i, p in enumerate(payloads)]), ORDER).orderBy("offset").collect()
    expected = [v for v in cases.values() for _ in range(2)]
    assert [(r.amount, r.reject_reason) for r in rows] == [
        (Decimal(v), None) if v else (None, "bad_value") for v in expected]
