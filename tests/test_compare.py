"""Comparing and repairing copies of a table, on made-up rows."""

from __future__ import annotations

from tests.builders import MEMBER
from tidemirror.operators import compare


def rows(spark, changes):
    table = {k: (k, f"name {k}", None, None) for k in range(400)} | changes
    return spark.createDataFrame([r for r in table.values() if r], MEMBER.spark_schema())


def test_only_differing_buckets_are_read_and_repaired(spark, tmp_dir):
    right, live = f"{tmp_dir}/right", f"{tmp_dir}/live"
    compare.store_copy(rows(spark, {}), MEMBER, right, buckets=64)
    # A lost row, a stale one, one whose value stands in another column, and one too many.
    compare.store_copy(rows(spark, {5: None, 7: (7, "old", None, None), 9: (9, None, "name 9", None),
                                    900: (900, "x", None, None)}), MEMBER, live, buckets=64)
    found = compare.differing_buckets(spark, right, live)
    assert 1 <= len(found) <= 4
    report = compare.repair_copy(spark, MEMBER, right, live, f"{tmp_dir}/report")
    assert sorted(map(tuple, report.select("key_text", "repair", "wrong_columns").collect())) == [
        ("5", "insert", None), ("7", "update", ["name"]), ("9", "update", ["name", "create_date"]), ("900", "delete", None)]
    assert compare.differing_buckets(spark, right, live) == []
    assert (sorted(map(tuple, compare.read_copy(spark, MEMBER, live).collect()))
            == sorted(map(tuple, compare.read_copy(spark, MEMBER, right).collect())))
    assert compare.repair_copy(spark, MEMBER, right, live, f"{tmp_dir}/second").count() == 0


def test_emptied_tables(spark, tmp_dir):
    compare.store_copy(rows(spark, {}).limit(0), MEMBER, f"{tmp_dir}/right")
    compare.store_copy(rows(spark, {}), MEMBER, f"{tmp_dir}/live")
    report = compare.repair_copy(spark, MEMBER, f"{tmp_dir}/right", f"{tmp_dir}/live", f"{tmp_dir}/report")
    assert report.filter("repair = 'delete'").count() == 400
    assert compare.read_copy(spark, MEMBER, f"{tmp_dir}/live").count() == 0
