"""Daily closings over several batches, and specs proposed from messages.  All messages are made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import LEDGER, T0, member, msg, records
from tidemirror.operators.day_ranges import END, blocks_between, blocks_with
from tidemirror.plans.proposals import element_fields, field_types, specs_of_fields
from tidemirror.plans import common as c
from tidemirror.plans.tables import validate_specs
from tidemirror.streaming.closings import DayClosings

DAY = 86_400


def test_blocks_cover_each_day_of_a_range_once(spark):
    ranges = [(0, 1), (5, 13), (6, 6), (739_000, 739_365), (739_001, END)]
    rows = spark.createDataFrame(ranges, "a int, b int").select("a", "b", F.explode(blocks_between(F.col("a"), F.col("b"))).alias("x"))
    days = spark.createDataFrame([(d,) for d in (0, 4, 5, 6, 12, 13, 738_999, 739_000, 739_001, 739_364, 739_365, END - 1)], "d int")
    found = (rows.join(days.select("d", F.explode(blocks_with(F.col("d"))).alias("x")), "x").groupBy("a", "b", "d").count().collect())
    assert all(r["count"] == 1 for r in found)
    assert {(r.a, r.b, r.d) for r in found} == {(a, b, r.d) for a, b in ranges for r in days.collect() if a <= r.d < b}


def line(i, account, amount, currency="EUR"):
    return {"ledger_id": i, "line_no": 1, "account": account, "amount": amount, "currency": currency}


def expected_closings(changes):
    """By hand: fold all changes until the end of each day anew.  ``changes``: (offset, day, type, line)."""
    result = {}
    for day in {d for _, d, _, _ in changes}:
        table = {}
        for _, d, typ, row in sorted(changes, key=lambda x: x[0]):
            if d <= day:
                table[row["ledger_id"]] = None if typ == "DELETE" else row
        groups = {}
        for row in filter(None, table.values()):
            groups.setdefault((day, row["account"], row["currency"]), []).append(row["amount"])
        for key, amounts in groups.items():
            known = [Decimal(a) for a in amounts if a is not None]
            result[key] = (len(amounts), *((sum(known), min(known), max(known)) if known else (None,) * 3))
    return result


def closings(spark, sink):
    return {((r.day - T0.date()).days, r.account, r.currency): (r.lines, r.balance, r.smallest, r.largest)
            for r in sink.read(spark).collect()}


def test_closings_do_not_depend_on_batches(spark, tmp_dir):
    """Lines change account, vanish and come late, in random order; a batch that runs again changes nothing."""
    rng = random.Random(5)
    changes = [(offset, rng.choice([0, 1, 2, 5, 9]), rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
                line(rng.randrange(8), rng.choice(["cash", "tax", None]), rng.choice(["1.10", "2.000000001", "-3", None]),
                     rng.choice(["EUR", None]))) for offset in range(90)]
    items = [(msg(typ, "ledger_line", row, database="billing"), offset, "ods.billing", 0, day * DAY + offset)
             for offset, day, typ, row in changes]
    once = DayClosings(LEDGER, f"{tmp_dir}/once")
    once(records(spark, items + items[:20]), 0)
    assert closings(spark, once) == expected_closings(changes)

    often = DayClosings(LEDGER, f"{tmp_dir}/often")
    rng.shuffle(items)
    for batch_id, part in enumerate((items[:40], items[40:41], items[41:])):
        often(records(spark, part), batch_id)
        often(records(spark, part), batch_id)
    assert closings(spark, often) == expected_closings(changes)


def test_only_changed_closings_are_written(spark, tmp_dir):
    sink = DayClosings(LEDGER, tmp_dir)
    item = lambda offset, day, row: (msg("INSERT", "ledger_line", row, database="billing"), offset, "ods.billing", 0, day * DAY)
    sink(records(spark, [item(1, 0, line(1, "cash", "5")), item(2, 0, line(2, "tax", "7")), item(3, 3, line(3, "cash", "1"))]), 0)
    sink(records(spark, [item(4, 3, line(4, "tax", "2"))]), 1)
    written = spark.read.parquet(f"{tmp_dir}/closings/batch_id=1").collect()
    assert [(r.account, (r.day - T0.date()).days, r.lines, r.balance) for r in written] == [("tax", 3, 2, Decimal(9))]


def test_closings_of_no_records(spark, tmp_dir):
    sink = DayClosings(LEDGER, tmp_dir)
    sink(records(spark, []), 0)
    assert sink.read(spark).count() == 0


def proposed(spark, *payloads):
    elements = element_fields(c.messages(records(spark, [(p, i) for i, p in enumerate(payloads)])))
    return field_types(elements, 0.95)


def test_types_come_from_most_values(spark):
    rows = [{"id": i, "big": str(2**40 + i), "price": 1.5 if i else "n/a", "mixed": i if i > 1 else "x", "none": None} for i in range(20)]
    fields = {r.field: r for r in proposed(spark, msg("INSERT", "t", *rows, pkNames=["id", "absent"])).collect()}
    assert {f: r.column_type for f, r in fields.items()} == {
        "id": "INT", "big": "BIGINT", "price": "DECIMAL(38,9)", "mixed": "STRING", "none": "STRING"}
    assert [f for f, r in fields.items() if r.is_key] == ["id"]
    assert (fields["none"].present, fields["none"].filled) == (20, 0)


def test_proposed_specs_are_valid_or_say_what_is_missing(spark):
    fields = proposed(spark, msg("INSERT", "keyed", {"b": 1, "a": 2, "c": "x"}, pkNames=["b", "a"]), msg("INSERT", "keyless", {"a": 1}),
                      msg("INSERT", "keyed", {"k": 1}, database="billing", pkNames=["k"]))
    specs = specs_of_fields(fields)
    by_name = {r.target_name: r for r in specs.collect()}
    assert by_name["ods.shop_keyed"].schema_ddl == "b INT, a INT, c STRING"
    assert by_name["ods.shop_keyed"].key_columns == ["b", "a"]
    assert by_name["ods.shop_keyed"].column_mapping == "b:B,a:A,c:C"
    assert {r.target_name: r.problem for r in validate_specs(specs).collect()} == {
        "ods.shop_keyed": None, "ods.billing_keyed": None, "ods.keyless": "key_not_in_schema"}


def test_fields_of_elements_are_counted_without_sorting_them(spark):
    elements = element_fields(c.messages(records(spark, [(msg("INSERT", "member", member(1, "a")), 0)])))
    plan = field_types(elements, 0.95)._jdf.queryExecution().executedPlan().toString()
    counts = [line for line in plan.splitlines() if "partial_count" in line]
    assert counts and all("HashAggregate" in line for line in counts)
