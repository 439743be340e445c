"""Small record sets built by the tests (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from tidemirror.sources.records import TRANSPORT_SCHEMA
from tidemirror.spec import TableSpec

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def records(spark, items):
    """``items``: (payload or None, offset[, topic[, partition[, seconds]]]) tuples."""
    rows = []
    for it in items:
        payload, offset = it[0], it[1]
        topic = it[2] if len(it) > 2 else "ods.shop"
        part = it[3] if len(it) > 3 else 0
        secs = it[4] if len(it) > 4 else offset
        value = None if payload is None else (payload.encode("utf-8") if isinstance(payload, str) else payload)
        rows.append((None, value, topic, part, offset, T0 + dt.timedelta(seconds=secs), 0))
    return spark.createDataFrame(rows, TRANSPORT_SCHEMA)


def msg(typ, table, *data, database="shop", **extra):
    body = {"type": typ, "database": database, "table": table, "data": list(data)}
    body.update(extra)
    return json.dumps(body)


MEMBER = TableSpec("ods.member", "shop", "member", "ods.shop", ("id",),
                   (("id", "INT"), ("name", "STRING"), ("create_date", "STRING"), ("modify_date", "STRING")),
                   (("id", "ID"), ("name", "NAME"), ("create_date", "CREATE_DATE"), ("modify_date", "MODIFY_DATE")),
                   10)
ORDER = TableSpec("ods.order_head", "shop", "order_head", "ods.shop", ("id",),
                  (("id", "BIGINT"), ("member_id", "INT"), ("status", "STRING"), ("amount", "DECIMAL(38,9)"),
                   ("note", "STRING"), ("create_date", "STRING"), ("modify_date", "STRING")),
                  (("id", "ID"), ("member_id", "MEMBER_ID"), ("status", "STATUS"), ("amount", "AMOUNT"),
                   ("note", "NOTE"), ("create_date", "CREATE_DATE"), ("modify_date", "MODIFY_DATE")), 10)
LEDGER = TableSpec("ods.ledger_line", "billing", "ledger_line", "ods.billing", ("ledger_id", "line_no"),
                   (("ledger_id", "BIGINT"), ("line_no", "INT"), ("account", "STRING"), ("amount", "DECIMAL(38,9)"),
                    ("currency", "STRING"), ("memo", "STRING"), ("create_date", "STRING"), ("modify_date", "STRING")),
                   (("ledger_id", "LEDGER_ID"), ("line_no", "LINE_NO"), ("account", "ACCOUNT"), ("amount", "AMOUNT"),
                    ("currency", "CURRENCY"), ("memo", "MEMO"), ("create_date", "CREATE_DATE"),
                    ("modify_date", "MODIFY_DATE")), 6)


def member(i, name, modify="2026-03-02 00:00:00", create="2026-03-01 00:00:00"):
    return {"id": i, "name": name, "create_date": create, "modify_date": modify}
