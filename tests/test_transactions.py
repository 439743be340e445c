"""Whole transactions and changes of keys, on a few made-up messages."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import LEDGER, MEMBER, member, msg, records
from tidemirror.operators.rekey import rows_with_former_values
from tidemirror.plans.common import messages
from tidemirror.plans.transactions import deliver_transactions, delivered, held_back, mirrored_with_key_changes
from tidemirror.sources.records import stream_records
from tidemirror.streaming.committed_files import CommittedFiles, CommittedFilesWriter


def line(number, amount="1"):
    return {"ledger_id": 1, "line_no": number, "amount": amount}


def broken_files():
    class Writer(CommittedFilesWriter):
        def write(self, iterator):
            def half():
                yield next(iterator)
                raise OSError("stopped half-way")
            return CommittedFilesWriter.write(self, half())

    class Files(CommittedFiles):
        @classmethod
        def name(cls):
            return "broken_files"

        def writer(self, schema, overwrite):
            return Writer(self.options["path"], self.options["batch"])

    return Files


def test_transactions_arrive_whole_and_once(spark, tmp_dir):
    good = msg("INSERT", "member", member(2, "b"), member(1, "a"), member(2, "c"))
    batches = [
        [(good, 1), (good, 1), (msg("INSERT", "member", member(3, "x"), member("x", "y")), 2)],
        [(good, 1), (msg("DELETE", "member", member(1, "a")), 3), (msg("INSERT", "coupon", member(9, "z")), 4)],
    ]
    for rows in batches:
        records(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")

    def run(**options):
        deliver_transactions(stream_records(spark, f"{tmp_dir}/in", 1), [MEMBER], f"{tmp_dir}/out", **options)

    def found():
        return sorted((r.offset, r.change_type, r.n_rows, r.keys) for r in delivered(spark, f"{tmp_dir}/out").collect())

    with pytest.raises(StreamingQueryException):
        run(files=broken_files())
    assert found() == []

    def stop(batch_id):
        raise OSError("stopped before the stream noted the batch")

    with pytest.raises(StreamingQueryException):
        run(after_write=stop)
    assert len(found()) >= 1
    run()
    run()
    assert found() == [(1, "INSERT", 3, ["2", "1", "2"]), (3, "DELETE", 1, ["1"])]
    assert [r.offset for r in held_back(spark, f"{tmp_dir}/out").collect()] == [2]


def test_a_repeated_batch_is_not_parsed_again(spark, tmp_dir, monkeypatch):
    from tidemirror.plans import transactions as t
    parsed, find = [], t.transactions
    monkeypatch.setattr(t, "transactions", lambda *args: parsed.append(1) or find(*args))
    records(spark, [(msg("INSERT", "member", member(1, "a")), 1)]).write.parquet(f"{tmp_dir}/in")

    def run(specs, **options):
        deliver_transactions(stream_records(spark, f"{tmp_dir}/in"), specs, f"{tmp_dir}/out", **options)

    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run([MEMBER], files=broken_files())
    assert len(parsed) == 1
    run([MEMBER, LEDGER])
    assert len(parsed) == 2
    assert [r["keys"] for r in delivered(spark, f"{tmp_dir}/out").collect()] == [["1"]]


def test_rows_leave_their_former_key(spark):
    def update(offset, *rows, old=None):
        return msg("UPDATE", "ledger_line", *rows, database="billing", old=old), offset, "ods.billing"

    log = [(msg("INSERT", "ledger_line", line(1), line(2), line(3), line(4), database="billing"), 1, "ods.billing"),
           update(2, line(10, "2"), line(2, "5"), old=[{"line_no": 1, "amount": "1"}, {"amount": "1"}]),
           update(3, line(30), line(40), old=[{"line_no": "3"}, {"line_no": None}]),
           # Not the form that names former values, and a value that doesn't convert.
           update(4, line(5), old={"line_no": 2}), update(5, line(6), old=[{"line_no": "two"}]),
           update(6, line(3, "7"))]
    log += log[1:2]

    def current(items):
        rows = rows_with_former_values(messages(records(spark, items)))
        return {r.line_no: int(r.amount) for r in mirrored_with_key_changes(spark, rows, LEDGER).collect()}

    assert current(log) == current(log[::-1]) == {10: 2, 2: 5, 30: 1, 4: 1, 40: 1, 5: 1, 6: 1, 3: 7}
