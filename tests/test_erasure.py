"""Erasing names of deleted members, against plain Python.  The hand-written messages are made up for the tests."""

from __future__ import annotations

import json
import os
import re
import shutil

import pytest

from tests.builders import MEMBER, msg, records
from tidemirror.functions.json_names import without_names
from tidemirror.functions.payload import decode_utf8
from tidemirror.plans import common as c
from tidemirror.plans.erasure import RECORD, erase_deleted_members, erased_copy
from tidemirror.sources.records import read_records

BLANK = " \t\n\r\f\v"


def member_id(value):
    if isinstance(value, str) and re.fullmatch(rf"[{BLANK}]*[+-]?[0-9]+[{BLANK}]*", value):
        value = int(value)
    return value if isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31 else None


def expected(text, gone):
    """The changed message and the number of names taken out; None if the payload stays."""
    if text is None or not text.strip(BLANK):
        return None
    try:
        message = json.loads(text)
    except ValueError:
        return "", 0
    if not isinstance(message, dict):
        return "", 0
    if message.get("database") not in (None, "shop") or message.get("table") not in (None, "member"):
        return None
    data, old = ([x] if isinstance(x, dict) else x if isinstance(x, list) else [] for x in (message.get("data"), message.get("old")))
    erased = 0
    for i, element in enumerate(data):
        who = member_id(element.get("id")) if isinstance(element, dict) else None
        for image in [element, *old[i:i + 1]] if who is None or who in gone else []:
            if isinstance(image, dict) and image.get("name") is not None:
                image["name"] = None
                erased += 1
    return (message, erased) if erased else None


def parsed(row):
    return (json.loads(row.payload) if row.payload else "", row.erased)


def test_odd_messages(spark):
    gone = spark.createDataFrame([(1,), (2,)], "id int")
    payloads = [
        msg("UPDATE", "member", {"id": 1, "name": "a"}, {"id": 3, "name": "b"}, old=[{"name": "c"}, {"name": "d"}]),
        '{"data": {"id": "2", "n\\u0061me": {"first": "a"}}, "old": {"name": 5}}',
        '{"table": "member", "data": [{"id": "x", "name": "a"}, 7, [], {"name": null}], "old": [null, {"name": "b"}]}',
        '{"table": null, "data": [{"id": 1, "other": "a"}], "old": [{"name": "b"}]}',
        msg("UPDATE", "order_head", {"id": 1, "name": "a"}), '["name"]', '{"name": ', " \n", None, "{}", '{"data": "name"}',
        '{"data": [{"id": 3, "name": "stays"}], "n": 1e400}']
    rows = records(spark, [(p, i) for i, p in enumerate(payloads)]).select(*RECORD, decode_utf8("value").alias("payload"))
    got = {r.offset: parsed(r) for r in erased_copy(rows, RECORD, MEMBER, gone).filter("erased IS NOT NULL").collect()}
    assert got == {i: new for i, p in enumerate(payloads) if (new := expected(p, {1, 2}))}
    assert {i: n for i, (_, n) in got.items()} == {0: 2, 1: 2, 2: 2, 3: 1, 5: 0, 6: 0}


def test_all_other_characters_stay():
    text = ' { "big" : 12345678901234567890.123456789 ,"data":[ { "name" : "a\\"]}" , "x":1.50 } ,{"name":"b"}], "e":{} } '
    assert without_names(text, {0}) == (text.replace('"a\\"]}"', "null"), 1)
    assert without_names("{}", {0}) == ("{}", 0)
    assert without_names('{"data":[],"old":[{"name":[1,{"a":2}]}]}', {0}) == ('{"data":[],"old":[{"name":null}]}', 1)
