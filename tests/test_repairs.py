"""Repairing quarantined amounts, on a few made-up ledger lines."""

from __future__ import annotations

from decimal import Decimal

from tests.builders import LEDGER, records
from tidemirror.plans.common import typed


def line(number, amount):
    return {"ledger_id": 1, "line_no": number, "amount": amount}


def test_amounts_with_exponents(spark):
    # The last three lose digits as doubles, have too many decimals, and are too large.
    written = ["1e3", "1.5E2", "-2.5e-3", "1e-9", "1.2345678901234567e3", "1e-10", "1e40"]
    payloads = [(f'{{"type":"INSERT","database":"billing","table":"ledger_line",'
                 f'"data":[{{"ledger_id":1,"line_no":{k},"amount":{amount}}}]}}', k, "ods.billing")
                for k, amount in enumerate(written)]
    rows = typed(records(spark, payloads), LEDGER).orderBy("offset").collect()
    exact = [Decimal(1000), Decimal(150), Decimal("-0.0025"), Decimal("1e-9")]
    assert [r.amount for r in rows] == exact + [None] * 3
    assert [r.reject_reason for r in rows] == [None] * 4 + ["bad_value"] * 3
